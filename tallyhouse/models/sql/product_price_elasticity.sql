SELECT stock_code, count(*) AS line_count,
       round(regr_slope(ln(quantity), ln(price)), 8) AS elasticity,
       round(regr_intercept(ln(quantity), ln(price)), 8) AS intercept
FROM silver_lines
WHERE stock_code IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT price) >= 3
