WITH parsed AS (
    SELECT unnest(regexp_extract(trim(invoice, ' '), '(?s)^(.*?)(\d{1,36})$', ['series', 'counter']))
    FROM bronze_lines
    WHERE invoice <> ''
), delivered AS (
    SELECT *, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS expected
    FROM (SELECT DISTINCT series, try_cast(counter AS HUGEINT) AS number FROM parsed WHERE counter <> '')
), profiles AS (
    SELECT series, count(*) / (max(number) - min(number) + 1) AS density,
           2 * count(*) FILTER (number = expected) >= count(*) - 1 AS is_consecutive
    FROM delivered
    GROUP BY series
)
SELECT series, expected::DECIMAL(37, 0) AS first_missing, (number - 1)::DECIMAL(37, 0) AS last_missing,
       (number - expected)::DECIMAL(37, 0) AS missing_invoices, density, is_consecutive, NULL::BIGINT AS unnumbered_lines
FROM delivered JOIN profiles USING (series)
WHERE number > expected
UNION ALL BY NAME
SELECT count(*) AS unnumbered_lines FROM parsed WHERE counter = '' HAVING count(*) > 0
