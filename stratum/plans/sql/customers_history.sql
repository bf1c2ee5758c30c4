-- Customers inserted and updated per version of the change history.
WITH versions AS (
  SELECT customer_id, name, tier, country_code, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(0 AS BIGINT) AS version
  FROM shop_customers
  UNION
  SELECT customer_id, name, tier, country_code, updated_at, CAST(version AS BIGINT) AS version
  FROM customer_updates
), pairs AS (
  SELECT DISTINCT customer_id, version FROM versions
), firsts AS (
  SELECT customer_id, min(version) AS first_version FROM pairs GROUP BY customer_id
)
SELECT p.version,
       CAST(count(*) FILTER (WHERE p.version = f.first_version) AS BIGINT) AS rows_inserted,
       CAST(count(*) FILTER (WHERE p.version > f.first_version) AS BIGINT) AS rows_updated,
       (SELECT max(updated_at) FROM versions v WHERE v.version = p.version) AS last_change_at
FROM pairs p JOIN firsts f USING (customer_id)
GROUP BY p.version ORDER BY p.version
