SELECT year, month,
       (row_number() OVER (
           PARTITION BY year, month ORDER BY sum(quantity) DESC, product_id NULLS FIRST, description NULLS FIRST
       ))::INTEGER AS place,
       product_id, description, sum(quantity)::BIGINT AS total_units_sold, sum(line_total) AS revenue
FROM {{facts_by_day}} JOIN stored_products USING (product_key)
GROUP BY year, month, product_id, description
QUALIFY place <= 10
