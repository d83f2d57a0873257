SELECT load_date, date_diff('month', invoice_date::DATE, load_date)::INTEGER AS months_after_sale,
       count(*) AS line_count, sum(quantity * price) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS load_share
FROM silver_lines
GROUP BY load_date, months_after_sale
