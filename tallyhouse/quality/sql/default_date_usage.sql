WITH lines AS (
    SELECT load_date, quantity * price AS line_total,
           invoice_date::DATE IN (SELECT invoice_date FROM stored_dates WHERE invoice_date <> '1999-01-01') AS by_day,
           invoice_date::TIME = TIME '00:00' AS at_midnight
    FROM silver_lines
)
SELECT load_date, count(*) AS line_count,
       count(*) FILTER (NOT by_day) AS default_lines_by_day,
       coalesce(sum(line_total) FILTER (NOT by_day), 0) AS default_revenue_by_day,
       count(*) FILTER (NOT (by_day AND at_midnight)) AS default_lines_by_timestamp,
       coalesce(sum(line_total) FILTER (NOT (by_day AND at_midnight)), 0) AS default_revenue_by_timestamp
FROM lines
GROUP BY load_date
