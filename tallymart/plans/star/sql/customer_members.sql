-- The customer dimension without its keys: the greatest staged row of each customer.
SELECT DISTINCT ON (customer_id) *
FROM stg_customers
WHERE customer_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
