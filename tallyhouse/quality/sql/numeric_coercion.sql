SELECT line_id, units AS quantity, unit_price AS price, coalesce(units > 0 AND unit_price > 0, false) AS is_valid
FROM {{typed_bronze}}
