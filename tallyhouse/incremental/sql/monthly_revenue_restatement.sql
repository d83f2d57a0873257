WITH added AS (
    SELECT year(invoice_date)::SMALLINT AS year, month(invoice_date)::TINYINT AS month, load_date,
           count(*) AS added_lines, sum(quantity * price) AS added_revenue
    FROM silver_lines GROUP BY ALL
)
SELECT *,
       sum(added_revenue) OVER (PARTITION BY year, month ORDER BY load_date) AS revenue_to_date,
       load_date > min(load_date) OVER (PARTITION BY year, month) AS is_restatement
FROM added
