WITH sold AS (
    SELECT date_trunc('month', sale_day) AS start, sum(line_total) AS revenue
    FROM {{facts_by_day}} WHERE is_dated GROUP BY ALL
), months AS (
    SELECT start, coalesce(revenue, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM sold)
    LEFT JOIN sold USING (start)
)
SELECT year(m.start)::SMALLINT AS year, month(m.start)::TINYINT AS month, m.revenue,
       month_ago.revenue AS previous_month_revenue, year_ago.revenue AS previous_year_revenue,
       m.revenue / nullif(month_ago.revenue, 0) AS month_ratio, m.revenue / nullif(year_ago.revenue, 0) AS year_ratio,
       sum(m.revenue) OVER (PARTITION BY year(m.start) ORDER BY m.start) AS year_to_date
FROM months m
LEFT JOIN months month_ago ON month_ago.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.start = m.start - INTERVAL 12 MONTH
