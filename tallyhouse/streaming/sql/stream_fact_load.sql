SELECT line_id, load_date, date_key, customer_key, product_key, quantity, price, line_total
FROM {{silver_with_stored_keys}}
WHERE date_key IS NOT NULL AND customer_key IS NOT NULL AND product_key IS NOT NULL
