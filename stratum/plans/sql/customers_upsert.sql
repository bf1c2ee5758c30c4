-- Customer table after merging the distinct changes of version 1.
WITH src AS (
  SELECT DISTINCT customer_id, name, tier, country_code, updated_at FROM customer_updates WHERE version = 1
)
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.tier ELSE t.tier END AS tier,
       CASE WHEN s.customer_id IS NOT NULL THEN s.country_code ELSE t.country_code END AS country_code,
       t.signup_at, s.updated_at
FROM shop_customers t FULL OUTER JOIN src s ON t.customer_id = s.customer_id
