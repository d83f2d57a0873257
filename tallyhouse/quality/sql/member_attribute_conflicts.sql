WITH lines (attribute, natural_key, text, line_id) AS (
    SELECT 'country', customer_id, country, line_id FROM silver_lines
    UNION ALL SELECT 'description', stock_code, description, line_id FROM silver_lines
), counted AS (
    SELECT attribute, natural_key, text, count(*) AS n, min(line_id) AS line_id FROM lines GROUP BY ALL
), ranked AS (
    SELECT *,
           first_value(text) OVER (PARTITION BY attribute, natural_key ORDER BY line_id) AS first_value,
           first_value(text) OVER (PARTITION BY attribute, natural_key ORDER BY n DESC, line_id) AS commonest_value
    FROM counted
)
SELECT attribute, min(line_id) AS first_line_id, natural_key, first_value, commonest_value,
       count(*) AS distinct_values, sum(n)::BIGINT AS line_count,
       (sum(n) FILTER (text IS DISTINCT FROM first_value))::BIGINT AS differing_lines
FROM ranked
GROUP BY attribute, natural_key, first_value, commonest_value
HAVING count(*) > 1
