WITH keyed AS {{silver_with_stored_keys}}
SELECT line_id, load_date, date_key, customer_key, product_key, quantity, price, line_total
FROM keyed
WHERE load_date NOT IN (SELECT load_date FROM keyed WHERE customer_key IS NULL OR product_key IS NULL)
  AND EXISTS (SELECT 1 FROM stored_dates WHERE invoice_date = DATE '1999-01-01')
  AND NOT EXISTS (SELECT 1 FROM stored_dates GROUP BY invoice_date HAVING count(*) > 1)
  AND NOT EXISTS (SELECT 1 FROM stored_customers GROUP BY customer_id HAVING count(*) > 1)
