SELECT first_copy AS kept_line_id, max(line_id) AS last_line_id, load_date, invoice,
       count(*) AS copies, count(DISTINCT invoice_date) AS date_spellings
FROM {{typed_bronze}}
WHERE sale_time IS NOT NULL AND invoice <> ''
GROUP BY first_copy, load_date, invoice
HAVING count(*) > 1
