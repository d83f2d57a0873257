SELECT product_id, description, sum(quantity)::BIGINT AS total_units_sold
FROM stored_facts JOIN stored_products USING (product_key)
GROUP BY product_id, description
ORDER BY total_units_sold DESC, product_id NULLS FIRST, description NULLS FIRST
LIMIT 10
