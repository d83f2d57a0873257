WITH sightings AS (
    SELECT customer_id, invoice_date::DATE AS seen_on, country FROM silver_lines
    WHERE customer_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id, invoice_date::DATE)
), sales AS (
    SELECT f.*, c.customer_id, c.country,
           (SELECT max(seen_on) FROM sightings s WHERE s.customer_id = c.customer_id AND seen_on <= sale_day) AS seen_on
    FROM {{facts_by_day}} f JOIN stored_customers c USING (customer_key)
    WHERE is_dated
)
SELECT customer_key, product_key, sale_day, quantity, price, seen_on,
       if(seen_on IS NULL, sales.country, sightings.country) AS country
FROM sales LEFT JOIN sightings USING (customer_id, seen_on)
