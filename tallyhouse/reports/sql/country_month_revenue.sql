SELECT year, month, country, count(*) AS line_count, count(DISTINCT customer_key) AS customers,
       sum(line_total) AS revenue,
       sum(line_total) / nullif(sum(sum(line_total)) OVER (PARTITION BY year, month), 0) AS month_share
FROM {{facts_by_day}} JOIN stored_customers USING (customer_key)
GROUP BY year, month, country
