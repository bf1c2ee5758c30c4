-- Trips and revenue per pickup borough and UTC pickup hour.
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
SELECT z.borough, s.hour_of_day, CAST(count(*) AS BIGINT) AS trip_count, sum(s.total_amount) AS total_revenue
FROM silver s JOIN taxi_zones z ON s.pickup_zone = z.zone_id
GROUP BY z.borough, s.hour_of_day
