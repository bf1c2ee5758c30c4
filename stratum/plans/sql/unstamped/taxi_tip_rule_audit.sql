-- Audit of the tip plausibility rule. Run timestamps (ingested_at, checked_at) are left out.
WITH counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE tip_amount IS NULL OR tip_amount < 0 OR tip_amount > fare_amount * 0.5) AS c0 FROM taxi_trips
), unpivoted AS (
    SELECT total, 0 AS rule_order, 'tip_plausibility' AS check_name, c0 AS bad FROM counts
)
SELECT check_name, CAST(bad AS BIGINT) AS bad_row_count, round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL' WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY rule_order
