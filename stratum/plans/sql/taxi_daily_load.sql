-- Rows, failed rows, stored rows and gate result of each date's run.
WITH t AS (
  SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs,
         CAST(to_timestamp(epoch_us(coalesce(tpep_pickup_datetime, tpep_dropoff_datetime)) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS run_date
  FROM taxi_trips
), runs AS (
  SELECT run_date, count(*) AS bronze_rows, count(*) FILTER (WHERE NOT ok) AS failed_rows, count(*) FILTER (WHERE ok) AS passed_rows
  FROM (SELECT run_date, NOT (total_amount <= 0 OR trip_distance <= 0 OR passenger_count <= 0 OR secs <= 0
                              OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                              OR secs / 60 > 300 OR fare_amount > 500) AS ok FROM t)
  GROUP BY run_date
)
SELECT run_date, bronze_rows, failed_rows,
       CASE WHEN failed_rows / bronze_rows <= 0.05 THEN passed_rows ELSE 0 END AS silver_rows,
       CASE WHEN failed_rows / bronze_rows <= 0.05 THEN 'passed' ELSE 'failed' END AS run_status
FROM runs
