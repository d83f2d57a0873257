SELECT (row_number() OVER (ORDER BY line_id))::INTEGER AS product_key, stock_code AS product_id, description, price
FROM silver_lines
WHERE line_id IN (SELECT min(line_id) FROM silver_lines GROUP BY stock_code)
