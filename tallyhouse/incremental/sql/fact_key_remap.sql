WITH new_customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(line_id)) AS new_customer_key
    FROM silver_lines GROUP BY customer_id
), new_products AS (
    SELECT stock_code, row_number() OVER (ORDER BY min(line_id)) AS new_product_key
    FROM silver_lines GROUP BY stock_code
), customer_map AS (
    SELECT customer_key, new_customer_key
    FROM stored_customers s JOIN new_customers n ON n.customer_id IS NOT DISTINCT FROM s.customer_id
), product_map AS (
    SELECT product_key, new_product_key
    FROM stored_products JOIN new_products ON stock_code IS NOT DISTINCT FROM product_id
)
SELECT f.*, new_customer_key, new_product_key
FROM stored_facts f LEFT JOIN customer_map USING (customer_key) LEFT JOIN product_map USING (product_key)
