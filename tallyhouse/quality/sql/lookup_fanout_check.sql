WITH stored (dimension, natural_key, member_key) AS (
    SELECT 'date', strftime(invoice_date, '%Y-%m-%d'), date_key FROM stored_dates
    UNION ALL SELECT 'customer', customer_id, customer_key FROM stored_customers
    UNION ALL SELECT 'product', product_id, product_key FROM stored_products
), used (dimension, natural_key) AS (
    SELECT 'date', strftime(invoice_date, '%Y-%m-%d') FROM silver_lines
    UNION ALL SELECT 'customer', customer_id FROM silver_lines
    UNION ALL SELECT 'product', stock_code FROM silver_lines
), repeated AS (
    SELECT dimension, min(member_key) AS lowest_key, natural_key, count(*) AS members
    FROM stored GROUP BY ALL HAVING count(*) > 1
)
SELECT r.*, count(u.dimension) AS matching_lines, count(u.dimension) * (r.members - 1) AS surplus_rows
FROM repeated r
LEFT JOIN used u ON u.dimension = r.dimension AND u.natural_key IS NOT DISTINCT FROM r.natural_key
GROUP BY r.dimension, r.lowest_key, r.natural_key, r.members
