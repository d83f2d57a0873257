WITH customers AS (
    SELECT count(*) AS members, count(*) - count(customer_id) AS ids, count(*) - count(country) AS countries
    FROM (SELECT * FROM silver_lines QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id) = 1)
), products AS (
    SELECT count(*) AS members, count(*) - count(stock_code) AS ids, count(*) - count(description) AS descriptions
    FROM (SELECT * FROM silver_lines QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY line_id) = 1)
), stored (table_name, row_count, names, types, null_counts) AS (
    SELECT 'Dim_Date', DATE '2025-01-01' - DATE '2000-01-01' + 2,
           ['DateKey', 'Year', 'Month', 'Day'], ['int32', 'int16', 'int8', 'int8'], [0, 0, 0, 0]
    UNION ALL
    SELECT 'Dim_Customer', members, ['CustomerKey', 'CustomerID', 'CustomerName', 'Country'],
           ['int32', 'string', 'string', 'string'], [0, ids, members, countries]
    FROM customers
    UNION ALL
    SELECT 'Dim_Product', members, ['ProductKey', 'ProductID', 'Description', 'Price'],
           ['int32', 'string', 'string', 'float64'], [0, ids, descriptions, 0]
    FROM products
    UNION ALL
    SELECT 'Fact_Invoice', count(*), ['DateKey', 'CustomerKey', 'ProductKey', 'Quantity', 'LineTotal'],
           ['int32', 'int32', 'int32', 'float64', 'float64'], [0, 0, 0, 0, 0]
    FROM silver_lines
    UNION ALL
    SELECT 'Dim_Promotion', 0, ['PromotionKey', 'Name', 'StartsAt'], ['int32', 'string', 'timestamp[s]'], [0, 0, 0]
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       unnest(types) AS stored_type, row_count, unnest(null_counts) AS null_count
FROM stored
