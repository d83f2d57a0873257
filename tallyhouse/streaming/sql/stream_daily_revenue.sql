SELECT invoice_date::DATE AS sale_day, country, count(*) AS line_count, sum(quantity) AS units,
       sum(quantity * price) AS revenue
FROM silver_lines
GROUP BY sale_day, country
