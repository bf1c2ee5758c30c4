-- Customers scored by how many others bought longer ago, less often or for less.
WITH clean AS (
  SELECT CustomerID, InvoiceNo, CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DOUBLE) AS TotalPrice,
         CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day
  FROM retail_invoices
  WHERE Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
), bought AS (
  SELECT CustomerID, CAST((SELECT max(day) FROM clean) - max(day) AS INTEGER) AS recency_days,
         count(DISTINCT InvoiceNo) AS invoice_count, round(sum(TotalPrice), 2) AS spend
  FROM clean GROUP BY CustomerID
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM bought
