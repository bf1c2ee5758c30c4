-- Revenue and trip count per UTC pickup hour over the trips passing all eight rules.
WITH t AS (
  SELECT *,
         epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs
  FROM taxi_trips
), silver AS (
  SELECT *, CAST((epoch_us(tpep_pickup_datetime) // 3600000000) % 24 AS INTEGER) AS hour_of_day
  FROM t
  WHERE NOT (total_amount <= 0 OR trip_distance <= 0 OR passenger_count <= 0 OR secs <= 0
             OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
             OR secs / 60 > 300 OR fare_amount > 500)
)
SELECT hour_of_day, sum(total_amount) AS total_revenue, CAST(count(*) AS BIGINT) AS trip_count
FROM silver
GROUP BY hour_of_day
ORDER BY hour_of_day
