-- Audit of the eight trip rules per UTC pickup date (dropoff date when pickup is null). Run timestamps (ingested_at, checked_at) are left out.
WITH trips AS (
  SELECT *,
         epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs
  FROM taxi_trips
), runs AS (
  SELECT *, coalesce(CAST(to_timestamp(epoch_us(tpep_pickup_datetime) // 1000000) AT TIME ZONE 'UTC' AS DATE),
                     CAST(to_timestamp(epoch_us(tpep_dropoff_datetime) // 1000000) AT TIME ZONE 'UTC' AS DATE)) AS run_date
  FROM trips
), counts AS (
  SELECT run_date, count(*) AS total, count(*) FILTER (WHERE total_amount <= 0) AS c0, count(*) FILTER (WHERE trip_distance <= 0) AS c1, count(*) FILTER (WHERE passenger_count <= 0) AS c2, count(*) FILTER (WHERE secs <= 0) AS c3, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS c4, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS c5, count(*) FILTER (WHERE secs / 60 > 300) AS c6, count(*) FILTER (WHERE fare_amount > 500) AS c7 FROM runs GROUP BY run_date
), unpivoted AS (
    SELECT run_date, total, 0 AS rule_order, 'negative_total_amount' AS check_name, c0 AS bad FROM counts UNION ALL
    SELECT run_date, total, 1 AS rule_order, 'zero_trip_distance' AS check_name, c1 AS bad FROM counts UNION ALL
    SELECT run_date, total, 2 AS rule_order, 'invalid_passenger_count' AS check_name, c2 AS bad FROM counts UNION ALL
    SELECT run_date, total, 3 AS rule_order, 'negative_trip_duration' AS check_name, c3 AS bad FROM counts UNION ALL
    SELECT run_date, total, 4 AS rule_order, 'null_pickup_datetime' AS check_name, c4 AS bad FROM counts UNION ALL
    SELECT run_date, total, 5 AS rule_order, 'null_dropoff_datetime' AS check_name, c5 AS bad FROM counts UNION ALL
    SELECT run_date, total, 6 AS rule_order, 'extreme_trip_duration' AS check_name, c6 AS bad FROM counts UNION ALL
    SELECT run_date, total, 7 AS rule_order, 'extreme_fare' AS check_name, c7 AS bad FROM counts
)
SELECT run_date, check_name, CAST(total AS BIGINT) AS total_rows, CAST(bad AS BIGINT) AS bad_row_count, round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL' WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY run_date, rule_order
