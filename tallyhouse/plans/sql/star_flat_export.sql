SELECT f.year, f.month, f.sale_day AS invoice_date, c.customer_id, c.country, p.product_id, p.description,
       f.quantity, f.price, f.line_total
FROM {{facts_by_day}} f
JOIN stored_customers c USING (customer_key)
JOIN stored_products p USING (product_key)
