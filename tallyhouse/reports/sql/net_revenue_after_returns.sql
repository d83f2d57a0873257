SELECT year(sale_time)::SMALLINT AS year, month(sale_time)::TINYINT AS month,
       count(*) FILTER (units > 0) AS sale_lines, count(*) FILTER (units < 0) AS return_lines,
       coalesce(sum(units * unit_price) FILTER (units > 0), 0) AS gross_revenue,
       coalesce(sum(-units * unit_price) FILTER (units < 0), 0) AS returned_value,
       round(gross_revenue - returned_value, 4) AS net_revenue
FROM {{typed_bronze}}
WHERE outcome IN ('kept', 'invalid_measure') AND unit_price > 0 AND units <> 0
GROUP BY year, month
