WITH lines AS (
    SELECT *, CASE WHEN NOT isfinite(quantity) OR quantity < -2147483648 OR quantity > 2147483647 THEN 'out_of_range'
                   WHEN quantity <> floor(quantity) THEN 'fraction' END AS problem
    FROM silver_lines
)
SELECT line_id, load_date, quantity AS source_quantity, problem,
       CASE WHEN problem IS NULL THEN lines.quantity::INTEGER END AS quantity,
       CASE WHEN problem IS NULL THEN lines.quantity * price END AS line_total
FROM lines
