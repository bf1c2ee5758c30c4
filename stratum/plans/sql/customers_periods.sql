-- Every state of a customer that differs from the one before it, until the next such state.
WITH states AS (
  SELECT customer_id, 0 AS version, name, tier, country_code, signup_at AS valid_from FROM shop_customers
  UNION
  SELECT customer_id, version, name, tier, country_code, updated_at FROM customer_updates
), openings AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY customer_id ORDER BY version)
  QUALIFY lag(version) OVER w IS NULL
       OR (name, tier, country_code) IS DISTINCT FROM
          (lag(name) OVER w, lag(tier) OVER w, lag(country_code) OVER w)
)
SELECT customer_id, version, name, tier, country_code, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY version)
