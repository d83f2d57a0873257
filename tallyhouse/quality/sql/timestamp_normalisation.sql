SELECT line_id,
       sale_time AS invoice_time,
       CASE WHEN invoice_date IS NULL THEN 'missing'
            WHEN sale_time IS NULL THEN 'unreadable'
            WHEN date_text NOT LIKE '%/%' THEN 'iso'
            WHEN split_part(date_text, '/', 1)::INTEGER > 12 THEN 'day_first'
            ELSE 'month_first' END AS reading,
       reading = 'month_first' AND day(sale_time) <= 12 AND day(sale_time) <> month(sale_time) AS ambiguous
FROM {{typed_bronze}}
