WITH lines AS (
    SELECT *, dense_rank() OVER (ORDER BY load_date) AS load_no FROM silver_lines
), firsts (load_date, load_no, dimension, natural_key, text, price, line_id) AS (
    SELECT load_date, load_no, 'customer', customer_id, country, NULL, line_id FROM lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY load_date, customer_id)
    UNION ALL
    SELECT load_date, load_no, 'product', stock_code, description, price, line_id FROM lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY load_date, stock_code)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY load_date, dimension ORDER BY line_id) AS number FROM firsts
)
SELECT now.load_date, now.dimension, count(*) AS members, count(*) - count(was.number) AS added,
       (SELECT count(*) FROM numbered n WHERE n.load_no = now.load_no - 1 AND n.dimension = now.dimension)
           - count(was.number) AS dropped,
       count(was.number) FILTER (now.text IS DISTINCT FROM was.text OR now.price IS DISTINCT FROM was.price) AS changed,
       count(*) FILTER (now.number <> was.number) AS renumbered
FROM numbered now
LEFT JOIN numbered was
    ON was.load_no = now.load_no - 1 AND was.dimension = now.dimension
    AND was.natural_key IS NOT DISTINCT FROM now.natural_key
GROUP BY now.load_date, now.load_no, now.dimension
