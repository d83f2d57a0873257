WITH checked (table_name, column_name) AS (
    VALUES ('stored_dates', 'date_key'), ('stored_dates', 'invoice_date'),
           ('stored_customers', 'customer_key'), ('stored_customers', 'customer_id'),
           ('stored_products', 'product_key'), ('stored_products', 'product_id')
), counted (column_name, n) AS (
    SELECT 'date_key', count(*) FROM stored_dates GROUP BY date_key
    UNION ALL SELECT 'invoice_date', count(*) FROM stored_dates GROUP BY invoice_date
    UNION ALL SELECT 'customer_key', count(*) FROM stored_customers GROUP BY customer_key
    UNION ALL SELECT 'customer_id', count(*) FROM stored_customers GROUP BY customer_id
    UNION ALL SELECT 'product_key', count(*) FROM stored_products GROUP BY product_key
    UNION ALL SELECT 'product_id', count(*) FROM stored_products GROUP BY product_id
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_values,
       count(*) FILTER (n > 1) AS repeated_values, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated_rows,
       repeated_values = 0 AS is_unique
FROM checked LEFT JOIN counted USING (column_name)
GROUP BY table_name, column_name
