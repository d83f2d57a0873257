WITH states AS (
    SELECT stock_code, description, price, invoice_date::DATE AS effective_date, line_id FROM silver_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY stock_code, invoice_date::DATE)
), opening AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY stock_code ORDER BY effective_date)
    QUALIFY description IS DISTINCT FROM lag(description) OVER timeline
         OR price IS DISTINCT FROM lag(price) OVER timeline
)
SELECT row_number() OVER (ORDER BY line_id) AS version_key, stock_code AS product_id,
       (row_number() OVER versions)::INTEGER AS version_no, description, price, effective_date,
       lead(effective_date) OVER versions AS end_date, end_date IS NULL AS is_current
FROM opening
WINDOW versions AS (PARTITION BY stock_code ORDER BY effective_date)
