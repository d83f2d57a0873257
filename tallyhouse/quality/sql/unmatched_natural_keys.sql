WITH keyed AS {{silver_with_stored_keys}}, unmatched AS (
    SELECT 'customer' AS dimension, customer_id AS natural_key, * FROM keyed WHERE customer_key IS NULL
    UNION ALL SELECT 'product', stock_code, * FROM keyed WHERE product_key IS NULL
)
SELECT dimension, min(line_id) AS first_line_id, natural_key, min(load_date) AS first_load_date,
       count(*) AS line_count, sum(line_total) AS revenue
FROM unmatched
GROUP BY dimension, natural_key
