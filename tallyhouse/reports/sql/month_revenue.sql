SELECT year, sum(line_total) AS december_revenue
FROM {{facts_by_day}}
WHERE year = 2009 AND month = 12
GROUP BY year
