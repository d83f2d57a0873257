SELECT line_id, load_date, outcome AS rule, CASE WHEN outcome = 'duplicate' THEN first_copy END AS duplicate_of,
       invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM {{typed_bronze}}
WHERE outcome <> 'kept'
