-- The keys are those of a run that meets all lines in its first batch; all else holds for any batching.
WITH members (dimension, first_line_id, natural_key, country, description, price) AS (
    SELECT 'customer', line_id, customer_id, country, NULL, NULL FROM silver_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)
    UNION ALL
    SELECT 'product', line_id, stock_code, NULL, description, price FROM silver_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY stock_code)
)
SELECT dimension, first_line_id, row_number() OVER (PARTITION BY dimension ORDER BY first_line_id) AS member_key,
       natural_key, country, description, price
FROM members
