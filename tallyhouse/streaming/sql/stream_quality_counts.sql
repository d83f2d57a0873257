SELECT load_date, count(*) AS input_rows,
       count(*) FILTER (outcome = 'bad_date') AS bad_dates,
       count(*) FILTER (outcome = 'missing_invoice') AS missing_invoices,
       count(*) FILTER (sale_time IS NOT NULL AND invoice <> '' AND (units > 0 AND unit_price > 0) IS NOT TRUE)
           AS invalid_measures,
       count(*) FILTER (sale_time IS NOT NULL AND invoice <> '' AND units > 0 AND unit_price > 0) AS passed_rows
FROM {{typed_bronze}}
GROUP BY load_date
