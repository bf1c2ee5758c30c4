-- Per country: invoice lines, cancellation lines, cancelled value and cancellation rate.
SELECT Country, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS BIGINT) AS cancelled_lines,
       sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN -Quantity * UnitPrice END) AS cancelled_value,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / count(*) * 100.0 AS cancelled_pct
FROM retail_invoices GROUP BY Country
