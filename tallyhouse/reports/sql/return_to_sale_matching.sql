WITH lines AS (
    SELECT * FROM {{typed_bronze}} WHERE outcome IN ('kept', 'invalid_measure') AND unit_price > 0
)
SELECT r.line_id AS return_line_id, s.line_id AS sale_line_id,
       (r.sale_time::DATE - s.sale_time::DATE)::INTEGER AS days_between, -r.units > s.units AS exceeds_sale
FROM lines r
LEFT JOIN lines s
    ON s.units > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.sale_time <= r.sale_time
WHERE r.units < 0
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.sale_time DESC, s.line_id DESC) = 1
