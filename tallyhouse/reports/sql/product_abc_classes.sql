WITH products AS (
    SELECT product_id, sum(quantity * f.price)::DECIMAL(30, 4) AS amount
    FROM stored_facts f JOIN stored_products USING (product_key)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS cumulative,
           sum(amount) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY amount DESC, product_id NULLS FIRST)
)
SELECT place, product_id, amount::DOUBLE AS revenue, cumulative / nullif(total, 0) AS cumulative_share,
       CASE WHEN total = 0 THEN NULL
            WHEN (cumulative - amount) * 100 < total * 80 THEN 'A'
            WHEN (cumulative - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
