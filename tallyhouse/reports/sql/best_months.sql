SELECT year, month, sum(line_total) AS total_revenue
FROM {{facts_by_day}}
GROUP BY year, month
ORDER BY round(total_revenue, 4) DESC, year, month
LIMIT 3
