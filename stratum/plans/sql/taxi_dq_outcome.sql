-- Pass / fail / unknown counts of the eight trip rules and the 5 % gate.
WITH t AS (
  SELECT *,
         epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS secs
  FROM taxi_trips
), tagged AS (
  SELECT NOT (total_amount <= 0 OR trip_distance <= 0 OR passenger_count <= 0 OR secs <= 0
              OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
              OR secs / 60 > 300 OR fare_amount > 500) AS ok
  FROM t
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE ok IS NULL) AS BIGINT) AS unknown_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT ok) / count(*) * 100.0 ELSE 0.0 END AS failed_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT ok) / count(*) ELSE 0.0 END <= 0.05 AS gate_passed
FROM tagged
