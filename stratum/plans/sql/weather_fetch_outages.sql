-- Unbroken runs of polled cycles without a usable response, per city.
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j0 FROM weather_payloads
), q AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p
), ok AS (
  SELECT DISTINCT requested_city, cycle_id FROM q
  WHERE j ->> '$.cod' = '200' AND json_type(j, '$.cod') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
), cycles AS (
  SELECT cycle_id, row_number() OVER (ORDER BY cycle_id) AS place
  FROM (SELECT DISTINCT cycle_id FROM weather_payloads WHERE cycle_id IS NOT NULL)
), missed AS (
  SELECT c.requested_city, y.cycle_id,
         y.place - row_number() OVER (PARTITION BY c.requested_city ORDER BY y.place) AS run
  FROM (SELECT DISTINCT requested_city FROM weather_payloads) c CROSS JOIN cycles y
  WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.requested_city IS NOT DISTINCT FROM c.requested_city AND ok.cycle_id = y.cycle_id)
)
SELECT requested_city, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id, count(*) AS missed_cycles
FROM missed GROUP BY requested_city, run
