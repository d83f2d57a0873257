SELECT (row_number() OVER (ORDER BY line_id))::INTEGER AS customer_key, customer_id,
       NULL::VARCHAR AS customer_name, country
FROM silver_lines
WHERE line_id IN (SELECT min(line_id) FROM silver_lines GROUP BY customer_id)
