SELECT load_date, outcome, count(*) AS line_count, count(units * unit_price) AS valued_lines,
       coalesce(sum(units * unit_price) FILTER (units * unit_price > 0), 0) AS positive_value,
       coalesce(sum(units * unit_price) FILTER (units * unit_price < 0), 0) AS negative_value
FROM {{typed_bronze}}
GROUP BY load_date, outcome
