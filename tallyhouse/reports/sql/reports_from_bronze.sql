WITH lines AS (
    SELECT *,
           CASE WHEN invoice_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01'
                THEN invoice_date::DATE ELSE DATE '1999-01-01' END AS sale_day,
           first_value(description) OVER (PARTITION BY stock_code ORDER BY line_id) AS first_description
    FROM {{clean_lines}}
), months AS (
    SELECT year(sale_day)::SMALLINT AS year, month(sale_day)::TINYINT AS month, sum(quantity * price) AS amount
    FROM lines GROUP BY ALL
)
SELECT 'best_sellers' AS report,
       (row_number() OVER (ORDER BY sum(quantity) DESC, stock_code NULLS FIRST))::INTEGER AS place,
       stock_code AS product_id, first_description AS description,
       NULL::SMALLINT AS year, NULL::TINYINT AS month, sum(quantity) AS amount
FROM lines GROUP BY stock_code, first_description QUALIFY place <= 10
UNION ALL
SELECT 'best_months', (row_number() OVER (ORDER BY round(amount, 4) DESC, year, month))::INTEGER AS place,
       NULL, NULL, year, month, amount
FROM months QUALIFY place <= 3
UNION ALL
SELECT 'month_revenue', 1, NULL, NULL, year, month, amount FROM months WHERE year = 2009 AND month = 12
