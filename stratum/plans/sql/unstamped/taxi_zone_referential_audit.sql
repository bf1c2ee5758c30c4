-- Audit of pickup and dropoff zones against the zone lookup. Run timestamps (ingested_at, checked_at) are left out.
WITH flagged AS (
  SELECT t.pickup_zone, t.dropoff_zone,
         EXISTS (SELECT 1 FROM taxi_zones z WHERE z.zone_id = t.pickup_zone) AS pickup_known,
         EXISTS (SELECT 1 FROM taxi_zones z WHERE z.zone_id = t.dropoff_zone) AS dropoff_known
  FROM taxi_trips t
), counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE pickup_zone IS NULL OR NOT pickup_known) AS c0, count(*) FILTER (WHERE dropoff_zone IS NULL OR NOT dropoff_known) AS c1 FROM flagged
), unpivoted AS (
    SELECT total, 0 AS rule_order, 'unknown_pickup_zone' AS check_name, c0 AS bad FROM counts UNION ALL
    SELECT total, 1 AS rule_order, 'unknown_dropoff_zone' AS check_name, c1 AS bad FROM counts
)
SELECT check_name, CAST(bad AS BIGINT) AS bad_row_count, round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL' WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY rule_order
