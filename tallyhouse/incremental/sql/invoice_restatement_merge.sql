WITH invoices AS (
    SELECT invoice, max(load_date) AS latest, count(DISTINCT load_date) AS deliveries
    FROM silver_lines WHERE invoice <> '' GROUP BY invoice
)
SELECT l.*, coalesce(i.deliveries, 1) AS deliveries
FROM silver_lines l LEFT JOIN invoices i ON i.invoice = l.invoice
WHERE i.invoice IS NULL OR l.load_date = i.latest
