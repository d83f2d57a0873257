WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (SELECT DISTINCT invoice, stock_code FROM silver_lines WHERE invoice <> '' AND stock_code IS NOT NULL)
)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT invoice) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
HAVING count(*) >= 5
