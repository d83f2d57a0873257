WITH incoming AS (
    SELECT customer_id, country, min(line_id) OVER (PARTITION BY customer_id) AS first_line
    FROM silver_lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, line_id) = 1
), compared AS (
    SELECT s.*, i.country AS new_country,
           i.first_line IS NOT NULL AND i.country IS DISTINCT FROM s.country
               AND s.customer_key = min(s.customer_key) OVER (PARTITION BY s.customer_id) AS updated
    FROM stored_customers s LEFT JOIN incoming i ON i.customer_id IS NOT DISTINCT FROM s.customer_id
)
SELECT customer_key, customer_id, customer_name, if(updated, new_country, country) AS country,
       if(updated, 'updated', 'unchanged') AS action
FROM compared
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM stored_customers) + row_number() OVER (ORDER BY first_line),
       customer_id, NULL, country, 'inserted'
FROM incoming i ANTI JOIN stored_customers s ON i.customer_id IS NOT DISTINCT FROM s.customer_id
