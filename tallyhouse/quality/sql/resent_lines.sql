SELECT line_id, load_date, invoice,
       first_value(load_date) OVER alike AS first_load_date,
       first_value(line_id) OVER alike AS first_line_id
FROM {{typed_bronze}}
WHERE sale_time IS NOT NULL AND invoice <> ''
WINDOW alike AS (
    PARTITION BY invoice, stock_code, description, quantity, sale_time, price, customer_id, country
    ORDER BY load_date, line_id
)
QUALIFY load_date > first_load_date
