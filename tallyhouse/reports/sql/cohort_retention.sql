WITH sales AS (
    SELECT *, date_trunc('month', min(sale_day) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM {{customer_sales}}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, sale_day)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention,
       sum(line_total) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
