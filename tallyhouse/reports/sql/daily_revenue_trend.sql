WITH facts AS (SELECT * FROM {{facts_by_day}} WHERE is_dated), days AS (
    SELECT sale_day, count(line_total) AS line_count, coalesce(sum(line_total), 0) AS revenue
    FROM (SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM facts)
    LEFT JOIN facts USING (sale_day)
    GROUP BY sale_day
)
SELECT *,
       avg(revenue) OVER (ORDER BY sale_day ROWS 6 PRECEDING) AS average_7_days,
       avg(revenue) OVER (ORDER BY sale_day ROWS 27 PRECEDING) AS average_28_days
FROM days
