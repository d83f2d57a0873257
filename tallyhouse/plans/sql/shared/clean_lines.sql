-- The bronze lines that cleaning keeps, typed.
SELECT line_id, load_date, invoice, stock_code, description, units AS quantity, sale_time AS invoice_date,
       unit_price AS price, customer_id, country
FROM {{typed_bronze}}
WHERE outcome = 'kept'
