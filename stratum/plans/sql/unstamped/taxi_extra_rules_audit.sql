-- Audit of the speed, tip-without-card and flag-format rules. Run timestamps (ingested_at, checked_at) are left out.
WITH trips AS (
  SELECT *,
         epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs
  FROM taxi_trips
), counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE CASE WHEN secs > 0 THEN trip_distance / (secs / 3600.0) END > 120) AS c0, count(*) FILTER (WHERE tip_amount > 0 AND payment_type <> 1) AS c1, count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS c2 FROM trips
), unpivoted AS (
    SELECT total, 0 AS rule_order, 'speed_over_120_mph' AS check_name, c0 AS bad FROM counts UNION ALL
    SELECT total, 1 AS rule_order, 'tip_without_card' AS check_name, c1 AS bad FROM counts UNION ALL
    SELECT total, 2 AS rule_order, 'flag_format' AS check_name, c2 AS bad FROM counts
)
SELECT check_name, CAST(bad AS BIGINT) AS bad_row_count, round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL' WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY rule_order
