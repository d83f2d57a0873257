WITH passing AS (
    SELECT load_date
    FROM silver_lines
    GROUP BY load_date
    HAVING bool_and(quantity = floor(quantity) AND quantity BETWEEN -2147483648 AND 2147483647)
), lines AS (
    SELECT * FROM silver_lines WHERE load_date = (SELECT max(load_date) FROM passing)
)
SELECT load_date, date_key, customer_key, product_key, quantity::INTEGER AS quantity, price, line_total
FROM {{freshly_keyed}}
