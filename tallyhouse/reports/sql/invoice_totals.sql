WITH invoices AS (
    SELECT min(line_id) AS line_id, min(invoice_date) AS invoice_time, count(*) AS line_count,
           count(DISTINCT stock_code) AS products, sum(quantity) AS units, sum(quantity * price) AS revenue
    FROM silver_lines WHERE invoice <> '' GROUP BY load_date, invoice
)
SELECT load_date, invoice, customer_id, country, invoice_time, line_count, products, units, revenue
FROM invoices JOIN silver_lines USING (line_id)
