-- Each trip rule's bad-row percentage per UTC pickup date against the previous date.
WITH trips AS (
  SELECT *,
         epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs
  FROM taxi_trips
), tagged AS (
  SELECT *,
         NOT (total_amount <= 0 OR trip_distance <= 0 OR passenger_count <= 0 OR secs <= 0
              OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
              OR secs / 60 > 300 OR fare_amount > 500) AS ok
  FROM trips
), silver AS (
  SELECT *,
         secs / 60.0 AS trip_duration_min,
         CAST((epoch_us(tpep_pickup_datetime) // 3600000000) % 24 AS INTEGER) AS hour_of_day,
         CAST(((epoch_us(tpep_pickup_datetime) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
         CAST(to_timestamp(epoch_us(tpep_pickup_datetime) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS pickup_date
  FROM tagged WHERE ok
), runs AS (
  SELECT *, coalesce(CAST(to_timestamp(epoch_us(tpep_pickup_datetime) // 1000000) AT TIME ZONE 'UTC' AS DATE),
                     CAST(to_timestamp(epoch_us(tpep_dropoff_datetime) // 1000000) AT TIME ZONE 'UTC' AS DATE)) AS run_date
  FROM trips
), counts AS (
  SELECT run_date, count(*) AS total,
         count(*) FILTER (WHERE total_amount <= 0) AS c1, count(*) FILTER (WHERE trip_distance <= 0) AS c2,
         count(*) FILTER (WHERE passenger_count <= 0) AS c3, count(*) FILTER (WHERE secs <= 0) AS c4,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS c5, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS c6,
         count(*) FILTER (WHERE secs / 60 > 300) AS c7, count(*) FILTER (WHERE fare_amount > 500) AS c8
  FROM runs WHERE run_date IS NOT NULL GROUP BY run_date
), audit AS (
  SELECT run_date, check_name, round(bad / total * 100.0, 4) AS bad_row_pct FROM (
    SELECT run_date, total, 'negative_total_amount' AS check_name, c1 AS bad FROM counts UNION ALL
    SELECT run_date, total, 'zero_trip_distance', c2 FROM counts UNION ALL
    SELECT run_date, total, 'invalid_passenger_count', c3 FROM counts UNION ALL
    SELECT run_date, total, 'negative_trip_duration', c4 FROM counts UNION ALL
    SELECT run_date, total, 'null_pickup_datetime', c5 FROM counts UNION ALL
    SELECT run_date, total, 'null_dropoff_datetime', c6 FROM counts UNION ALL
    SELECT run_date, total, 'extreme_trip_duration', c7 FROM counts UNION ALL
    SELECT run_date, total, 'extreme_fare', c8 FROM counts)
)
SELECT run_date, check_name, bad_row_pct,
       lag(bad_row_pct) OVER (PARTITION BY check_name ORDER BY run_date) AS prev_bad_row_pct,
       bad_row_pct - lag(bad_row_pct) OVER (PARTITION BY check_name ORDER BY run_date) AS pct_change
FROM audit ORDER BY check_name, run_date
