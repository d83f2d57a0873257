WITH lines AS (
    SELECT *,
           outcome NOT IN ('bad_date', 'missing_invoice') AS compared,
           count(*) OVER (PARTITION BY load_date, invoice, compared) AS invoice_rows,
           count(*) OVER (PARTITION BY first_copy) AS copies
    FROM {{typed_bronze}}
)
SELECT load_date,
       count(*) AS input_rows,
       count(*) FILTER (outcome = 'bad_date') AS bad_dates,
       count(*) FILTER (outcome = 'missing_invoice') AS missing_invoices,
       count(*) FILTER (compared AND invoice_rows > 1) AS repeated_invoice_rows,
       count(*) FILTER (compared AND copies > 1) AS duplicate_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
       count(*) FILTER (outcome = 'invalid_measure') AS invalid_measures,
       count(*) FILTER (outcome = 'kept') AS clean_rows
FROM lines
GROUP BY load_date
