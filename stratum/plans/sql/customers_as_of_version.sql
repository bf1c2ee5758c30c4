-- Customer state as of version 10 of the change history.
WITH versions AS (
  SELECT customer_id, name, tier, country_code, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(0 AS BIGINT) AS version
  FROM shop_customers
  UNION
  SELECT customer_id, name, tier, country_code, updated_at, CAST(version AS BIGINT) AS version
  FROM customer_updates
)
SELECT customer_id, name, tier, country_code, version FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY version DESC) AS rn
  FROM versions WHERE version <= 10
) WHERE rn = 1
