-- Trips and revenue per pickup zone of Silver trips with zone labels.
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
), per_zone AS (
  SELECT pickup_zone, CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS total_revenue
  FROM silver GROUP BY pickup_zone
)
SELECT p.pickup_zone, z.borough, z.zone_name, p.trip_count, p.total_revenue,
       p.total_revenue / p.trip_count AS avg_total
FROM per_zone p LEFT JOIN taxi_zones z ON p.pickup_zone = z.zone_id
ORDER BY p.total_revenue DESC, p.pickup_zone ASC
