WITH span AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE
               AS invoice_date
    FROM silver_lines
), days AS (
    SELECT date_key, invoice_date, false AS is_new FROM stored_dates
    UNION ALL
    SELECT (SELECT coalesce(max(date_key), 0) FROM stored_dates) + row_number() OVER (ORDER BY invoice_date),
           invoice_date, true
    FROM span ANTI JOIN stored_dates USING (invoice_date)
)
SELECT date_key, invoice_date, year(invoice_date)::SMALLINT AS year, month(invoice_date)::TINYINT AS month,
       day(invoice_date)::TINYINT AS day, is_new
FROM days
