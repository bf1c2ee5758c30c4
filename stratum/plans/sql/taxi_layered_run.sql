-- Row counts of every table a successful taxi run stores.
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
SELECT * FROM (VALUES
  ('bronze', 'bronze', (SELECT CAST(count(*) AS BIGINT) FROM taxi_trips)),
  ('audit', 'dq_audit', CAST(8 AS BIGINT)),
  ('silver', 'silver', (SELECT CAST(count(*) AS BIGINT) FROM silver)),
  ('gold', 'hourly_revenue', (SELECT CAST(count(DISTINCT hour_of_day) AS BIGINT) FROM silver)),
  ('gold', 'weekday_means', (SELECT CAST(count(DISTINCT day_of_week) AS BIGINT) FROM silver)),
  ('gold', 'top_trips', (SELECT CAST(least(count(*), 10) AS BIGINT) FROM silver))
) AS t(layer, table_name, row_count)
