SELECT min(line_id) AS first_line_id, load_date, invoice, count(*) AS line_count,
       count(DISTINCT customer_id) + max((customer_id IS NULL)::INTEGER) AS customers,
       count(DISTINCT country) + max((country IS NULL)::INTEGER) AS countries,
       count(DISTINCT sale_time) AS sale_times,
       customers > 1 OR countries > 1 OR sale_times > 1 AS is_conflicting
FROM {{typed_bronze}}
WHERE sale_time IS NOT NULL
GROUP BY load_date, invoice
HAVING count(*) > 1
