WITH sorted AS (
    SELECT stock_code, list(price ORDER BY price) AS prices, count(*) AS n
    FROM silver_lines GROUP BY stock_code HAVING count(*) >= 10
), medians AS (
    SELECT stock_code, (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_price FROM sorted
)
SELECT line_id, stock_code, price, median_price, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM silver_lines JOIN medians USING (stock_code)
WHERE price > 4 * median_price OR price < median_price / 4
