WITH orphans (key_column, key_value, line_total) AS (
    SELECT 'date_key', date_key, quantity * price
    FROM stored_facts ANTI JOIN stored_dates USING (date_key)
    UNION ALL
    SELECT 'customer_key', customer_key, quantity * price
    FROM stored_facts ANTI JOIN stored_customers USING (customer_key)
    UNION ALL
    SELECT 'product_key', product_key, quantity * price
    FROM stored_facts ANTI JOIN stored_products USING (product_key)
)
SELECT key_column, key_value, count(*) AS fact_rows, sum(line_total) AS revenue
FROM orphans
GROUP BY key_column, key_value
