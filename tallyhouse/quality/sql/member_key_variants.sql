WITH lines (dimension, natural_key, line_total) AS (
    SELECT 'customer', customer_id, quantity * price FROM silver_lines
    UNION ALL SELECT 'product', stock_code, quantity * price FROM silver_lines
)
SELECT dimension, natural_key,
       first_value(natural_key) OVER (
           PARTITION BY dimension, regexp_replace(upper(trim(natural_key, ' ')), '\.0$', '')
           ORDER BY count(*) DESC, natural_key
       ) AS usual_key,
       count(*) AS line_count, sum(line_total) AS revenue
FROM lines
GROUP BY dimension, natural_key
QUALIFY natural_key <> usual_key
