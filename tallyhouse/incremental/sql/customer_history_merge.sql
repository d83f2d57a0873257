-- A stored member's first version keeps its stored key; the others follow by their opening line.
WITH stored AS (
    SELECT customer_id, country, NULL::DATE AS effective_date, customer_key, NULL::BIGINT AS line_id
    FROM stored_customers
    QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)
), states AS (
    SELECT * FROM stored
    UNION ALL
    SELECT customer_id, country, load_date, NULL, line_id FROM silver_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id, load_date)
), opening AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR country IS DISTINCT FROM lag(country) OVER timeline
)
SELECT customer_id, (row_number() OVER versions)::INTEGER AS version_no,
       coalesce(customer_key,
                (SELECT coalesce(max(customer_key), 0) FROM stored) + row_number() OVER (ORDER BY line_id NULLS LAST)
       ) AS version_key,
       country, effective_date, lead(effective_date) OVER versions AS end_date, end_date IS NULL AS is_current
FROM opening
WINDOW versions AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST)
