-- Dated facts of customers who have an id.
SELECT *
FROM {{facts_by_day}}
WHERE is_dated AND customer_key IN (SELECT customer_key FROM stored_customers WHERE customer_id IS NOT NULL)
