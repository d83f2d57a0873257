WITH lines AS (
    SELECT line_id, customer_id, stock_code, sale_time AS invoice_date, units AS quantity, unit_price AS price
    FROM {{typed_bronze}}
    WHERE sale_time IS NOT NULL AND line_id = first_copy AND units > 0 AND unit_price > 0
)
SELECT CASE WHEN invoice_date::TIME = TIME '00:00' THEN date_key ELSE 1 END AS date_key,
       customer_key, product_key, quantity, price
FROM {{freshly_keyed}}
