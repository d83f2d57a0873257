WITH customers AS (
    SELECT customer_key, (max(max(sale_day)) OVER () - max(sale_day))::INTEGER AS recency_days,
           count(DISTINCT sale_day) AS frequency, round(sum(line_total), 4) AS monetary
    FROM {{customer_sales}}
    GROUP BY customer_key
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
