WITH keyed AS (
    SELECT *,
           min(line_id) FILTER (customer_key IS NULL) OVER (PARTITION BY customer_id) AS new_customer_line,
           min(line_id) FILTER (product_key IS NULL) OVER (PARTITION BY stock_code) AS new_product_line
    FROM {{silver_with_stored_keys}}
)
SELECT NULL::DATE AS load_date, date_key, customer_key, product_key, quantity::DOUBLE AS quantity, price,
       quantity * price AS line_total
FROM stored_facts
UNION ALL
SELECT load_date, date_key,
       coalesce(customer_key, (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
                              + dense_rank() OVER (ORDER BY new_customer_line NULLS LAST)),
       coalesce(product_key, (SELECT coalesce(max(product_key), 0) FROM stored_products)
                             + dense_rank() OVER (ORDER BY new_product_line NULLS LAST)),
       quantity, price, line_total
FROM keyed
