-- Three products most often on the same invoice as each product, ties by smaller code.
WITH items AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM retail_invoices WHERE Quantity > 0 AND UnitPrice > 0
), pairs AS (
  SELECT a.StockCode, b.StockCode AS companion_code, count(*) AS baskets_together
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY baskets_together DESC, companion_code) AS INTEGER) AS companion_rank
  FROM pairs
), sold AS (
  SELECT StockCode, count(*) AS baskets FROM items GROUP BY StockCode
)
SELECT StockCode, companion_code, companion_rank, baskets_together, baskets, baskets_together / baskets AS share
FROM ranked JOIN sold USING (StockCode) WHERE companion_rank <= 3
