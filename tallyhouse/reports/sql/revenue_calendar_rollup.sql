WITH facts AS (SELECT *, day(sale_day)::TINYINT AS day FROM {{facts_by_day}}), grains AS (
    SELECT 'day' AS grain, year, month, day, quantity, line_total FROM facts
    UNION ALL SELECT 'month', year, month, NULL, quantity, line_total FROM facts
    UNION ALL SELECT 'year', year, NULL, NULL, quantity, line_total FROM facts
    UNION ALL SELECT 'total', NULL, NULL, NULL, quantity, line_total FROM facts
)
SELECT grain, year, month, day, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
FROM grains
GROUP BY grain, year, month, day
