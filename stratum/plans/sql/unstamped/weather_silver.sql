-- Passed readings of cycles without a failed reading, in Celsius. Run timestamps (ingested_at, checked_at) are left out.
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j0 FROM weather_payloads
), q AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p
), bronze AS (
  SELECT fetch_id, cycle_id, requested_city, fetched_at,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS city,
    CASE WHEN json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.main.temp' AS DOUBLE) END AS temp_k,
    CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.main.humidity' AS BIGINT) END AS humidity,
    CASE WHEN json_type(j, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.wind.speed' AS DOUBLE) END AS wind_speed,
    CASE WHEN json_type(j, '$.weather[0].description') = 'VARCHAR' THEN j ->> '$.weather[0].description' END AS weather
  FROM q
), tagged AS (
  SELECT *,
         NOT (city IS NULL OR city = '' OR temp_k IS NULL OR humidity IS NULL OR wind_speed IS NULL
              OR weather IS NULL OR temp_k < 180 OR temp_k > 340 OR humidity < 0 OR humidity > 100
              OR wind_speed < 0 OR wind_speed > 113 OR (temp_k = 0 AND humidity = 0)) AS ok
  FROM bronze
), gate AS (
  SELECT cycle_id, count(*) AS total_rows, count(*) FILTER (WHERE NOT ok) AS failed_rows, count(*) FILTER (WHERE ok IS NULL) AS unknown_rows
  FROM tagged GROUP BY cycle_id
), silver AS (
  SELECT t.*, t.temp_k - 273.15 AS temperature_c
  FROM tagged t JOIN gate g USING (cycle_id)
  WHERE g.failed_rows = 0 AND t.ok
)
SELECT fetch_id, cycle_id, requested_city, fetched_at, city, temp_k, humidity, wind_speed, weather, temperature_c FROM silver
