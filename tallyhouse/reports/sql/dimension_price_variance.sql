SELECT product_key, product_id, p.price AS dimension_price, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity * f.price) AS revenue, revenue / nullif(units, 0) AS average_price,
       units * p.price AS revenue_at_dimension_price,
       CASE WHEN p.price IS NOT NULL THEN count(*) FILTER (f.price < p.price) END AS lines_below,
       CASE WHEN p.price IS NOT NULL THEN count(*) FILTER (f.price > p.price) END AS lines_above
FROM stored_facts f JOIN stored_products p USING (product_key)
GROUP BY product_key, product_id, p.price
