-- Bronze lines with their time and numbers read, and the first line among their copies.
WITH stripped AS (
    SELECT *,
           trim(invoice_date, e' \t\n\r\f' || chr(11)) AS date_text,
           trim(quantity, e' \t\n\r\f' || chr(11)) AS quantity_text,
           trim(price, e' \t\n\r\f' || chr(11)) AS price_text
    FROM bronze_lines
), typed AS (
    SELECT * EXCLUDE (quantity_text, price_text),
           CASE
               WHEN regexp_matches(date_text, '^0000|/0000') THEN NULL
               WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?')
                   THEN try_strptime(replace(date_text, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
               WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
                   THEN try_strptime(date_text, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                                 '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])
           END AS sale_time,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(quantity_text AS DOUBLE)) THEN quantity_text::DOUBLE END AS units,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(price_text AS DOUBLE)) THEN price_text::DOUBLE END AS unit_price
    FROM stripped
)
SELECT *,
       min(line_id) OVER (
           PARTITION BY load_date, invoice, stock_code, description, quantity, sale_time, price, customer_id, country
       ) AS first_copy,
       CASE WHEN sale_time IS NULL THEN 'bad_date'
            WHEN coalesce(invoice, '') = '' THEN 'missing_invoice'
            WHEN line_id > first_copy THEN 'duplicate'
            WHEN units > 0 AND unit_price > 0 THEN 'kept'
            ELSE 'invalid_measure' END AS outcome
FROM typed
