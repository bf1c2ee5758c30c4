-- Audit that every decoded order names a known customer. Run timestamps (ingested_at, checked_at) are left out.
WITH raw_lines AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j0
  FROM order_files
  WHERE line <> ''
), parsed AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM raw_lines
), bronze AS (
  SELECT
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN j ->> '$.order_id' END AS order_id,
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN j ->> '$.product' END AS product,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j ->> '$.country' END AS country,
    CASE WHEN json_type(j, '$.customer_id') = 'VARCHAR' THEN j ->> '$.customer_id' END AS customer_id,
    file_name AS source_file, line_no, landed_at
  FROM parsed
), flagged AS (
  SELECT b.customer_id, EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = b.customer_id) AS known
  FROM bronze b
), counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE customer_id IS NULL OR NOT known) AS c0 FROM flagged
), unpivoted AS (
    SELECT total, 0 AS rule_order, 'unknown_customer_id' AS check_name, c0 AS bad FROM counts
)
SELECT check_name, CAST(bad AS BIGINT) AS bad_row_count, round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL' WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY rule_order
