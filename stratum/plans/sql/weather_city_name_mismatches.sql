-- Per requested city: responses naming another city, exactly and ignoring case, and empty names.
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
)
SELECT requested_city, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE city IS NOT NULL AND city <> requested_city) AS BIGINT) AS name_differs,
       CAST(count(*) FILTER (WHERE city IS NOT NULL AND lower(city) <> lower(requested_city)) AS BIGINT) AS differs_ignoring_case,
       CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empty_name
FROM bronze GROUP BY requested_city
