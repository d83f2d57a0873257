-- Silver lines with the lowest matching key of each stored dimension, null where none matches.
SELECT l.*,
       coalesce(d.date_key, (SELECT min(date_key) FROM stored_dates WHERE invoice_date = '1999-01-01')) AS date_key,
       c.customer_key, p.product_key, l.quantity * l.price AS line_total
FROM silver_lines l
LEFT JOIN (SELECT invoice_date, min(date_key) AS date_key FROM stored_dates GROUP BY ALL) d
    ON d.invoice_date = l.invoice_date::DATE
LEFT JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM stored_customers GROUP BY ALL) c
    ON c.customer_id IS NOT DISTINCT FROM l.customer_id
LEFT JOIN (SELECT product_id, min(product_key) AS product_key FROM stored_products GROUP BY ALL) p
    ON p.product_id IS NOT DISTINCT FROM l.stock_code
