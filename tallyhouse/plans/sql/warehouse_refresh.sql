WITH lines AS (SELECT * FROM silver_lines)
SELECT k.date_key, k.customer_key, k.product_key,
       CASE WHEN k.date_key = 1 THEN DATE '1999-01-01' ELSE k.invoice_date::DATE END AS calendar_date,
       k.customer_id, c.country, k.stock_code AS product_id, p.description, k.quantity, k.price, k.line_total
FROM {{freshly_keyed}} k
JOIN lines c ON c.line_id = k.customer_line
JOIN lines p ON p.line_id = k.product_line
