-- Stored facts whose date key is stored, with that day and their value.
SELECT f.*, d.invoice_date AS sale_day, year(d.invoice_date)::SMALLINT AS year, month(d.invoice_date)::TINYINT AS month,
       f.quantity * f.price AS line_total, d.invoice_date <> DATE '1999-01-01' AS is_dated
FROM stored_facts f JOIN stored_dates d USING (date_key)
