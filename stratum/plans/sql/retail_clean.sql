-- Clean retail lines with a UTC invoice time and line total.
WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS INTEGER) AS Quantity,
         CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
         CAST(UnitPrice AS DOUBLE) AS UnitPrice, CustomerID, Country,
         CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DOUBLE) AS TotalPrice
  FROM retail_invoices
  WHERE Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
)
SELECT * FROM clean
