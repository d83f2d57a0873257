SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_id NULLS FIRST, description NULLS FIRST))::INTEGER
           AS place,
       product_id, description, sum(quantity)::BIGINT AS total_units_sold
FROM stored_facts JOIN stored_products USING (product_key)
GROUP BY product_id, description
QUALIFY place <= 10
