WITH incoming AS (
    SELECT stock_code, description, price, min(line_id) OVER (PARTITION BY stock_code) AS first_line
    FROM silver_lines
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY load_date DESC, line_id) = 1
), compared AS (
    SELECT s.*, i.description AS new_description, i.price AS new_price,
           i.first_line IS NOT NULL
               AND (i.description IS DISTINCT FROM s.description OR i.price IS DISTINCT FROM s.price)
               AND s.product_key = min(s.product_key) OVER (PARTITION BY s.product_id) AS updated
    FROM stored_products s LEFT JOIN incoming i ON i.stock_code IS NOT DISTINCT FROM s.product_id
)
SELECT product_key, product_id, if(updated, new_description, description) AS description,
       if(updated, new_price, price) AS price, if(updated, 'updated', 'unchanged') AS action
FROM compared
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM stored_products) + row_number() OVER (ORDER BY first_line),
       stock_code, description, price, 'inserted'
FROM incoming i ANTI JOIN stored_products s ON i.stock_code IS NOT DISTINCT FROM s.product_id
