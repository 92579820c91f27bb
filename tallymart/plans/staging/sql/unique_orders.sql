-- The greatest staged row of each order.
SELECT DISTINCT ON (order_id) *
FROM stg_orders
WHERE order_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
