-- The rows of the enclosing query's `lines`, with the keys of a star built from them alone.
SELECT *,
       (CASE WHEN invoice_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01'
             THEN 2 + (invoice_date::DATE - DATE '2000-01-01') ELSE 1 END)::INTEGER AS date_key,
       (dense_rank() OVER (ORDER BY customer_line))::INTEGER AS customer_key,
       (dense_rank() OVER (ORDER BY product_line))::INTEGER AS product_key,
       quantity * price AS line_total
FROM (
    SELECT *,
           min(line_id) OVER (PARTITION BY customer_id) AS customer_line,
           min(line_id) OVER (PARTITION BY stock_code) AS product_line
    FROM lines
)
