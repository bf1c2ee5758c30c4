-- Every customer with the values of their newest change, else those of the customer table.
WITH newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_updates)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version DESC) = 1
)
SELECT customer_id,
       CASE WHEN n.version IS NULL THEN c.name ELSE n.name END AS name,
       CASE WHEN n.version IS NULL THEN c.tier ELSE n.tier END AS tier,
       CASE WHEN n.version IS NULL THEN c.country_code ELSE n.country_code END AS country_code,
       c.signup_at, n.updated_at, coalesce(n.version, 0) AS version
FROM shop_customers c FULL JOIN newest n USING (customer_id)
