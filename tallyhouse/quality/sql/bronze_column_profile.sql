SELECT load_date, column_name, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(text, ' *') AND (text LIKE ' %' OR text LIKE '% ')) AS padded_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length
FROM bronze_lines
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
)
GROUP BY load_date, column_name
