SELECT year, country, count(DISTINCT customer_id) AS customers, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
FROM {{facts_by_day}}
JOIN stored_customers USING (customer_key)
GROUP BY year, country
