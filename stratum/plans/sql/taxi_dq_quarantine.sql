-- Bronze trips that failed or stayed unknown under the trip rules, with the rules broken.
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
)
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_zone, dropoff_zone, rate_code, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       CASE WHEN ok = false THEN 'failed' ELSE 'unknown' END AS dq_status,
       list_filter([
         CASE WHEN total_amount <= 0 THEN 'negative_total_amount' END,
         CASE WHEN trip_distance <= 0 THEN 'zero_trip_distance' END,
         CASE WHEN passenger_count <= 0 THEN 'invalid_passenger_count' END,
         CASE WHEN secs <= 0 THEN 'negative_trip_duration' END,
         CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
         CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
         CASE WHEN secs / 60 > 300 THEN 'extreme_trip_duration' END,
         CASE WHEN fare_amount > 500 THEN 'extreme_fare' END
       ], lambda x: x IS NOT NULL) AS failed_checks
FROM tagged WHERE ok IS NOT true
