-- Clean lines of the five top customers with running spend.
WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS INTEGER) AS Quantity,
         CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
         CAST(UnitPrice AS DOUBLE) AS UnitPrice, CustomerID, Country,
         CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DOUBLE) AS TotalPrice
  FROM retail_invoices
  WHERE Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
), top AS (
  SELECT CustomerID FROM clean GROUP BY CustomerID ORDER BY sum(TotalPrice) DESC, CustomerID ASC LIMIT 5
)
SELECT c.*, sum(TotalPrice) OVER (PARTITION BY c.CustomerID
          ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Quantity NULLS FIRST,
                   UnitPrice NULLS FIRST, Description NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumulativeSum
FROM clean c JOIN top USING (CustomerID)
