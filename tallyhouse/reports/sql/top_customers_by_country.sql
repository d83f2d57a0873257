WITH totals AS (
    SELECT customer_key, customer_id, country, count(*) AS line_count, round(sum(quantity * price), 4) AS revenue
    FROM stored_facts JOIN stored_customers USING (customer_key)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_key, customer_id, country
)
SELECT customer_key, customer_id, country,
       (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_key))::INTEGER AS place,
       line_count, revenue
FROM totals
QUALIFY place <= 10
