SELECT
    fact.* REPLACE (coalesce(newest.customer_id, fact.customer_id) AS customer_id),
    newest.customer_id IS NULL AND fact.customer_id IS NOT NULL AS is_repaired
FROM fact_order AS fact
JOIN unique_orders AS header ON header.order_id = fact.order_id
LEFT JOIN next_customer_members AS newest ON newest.customer_id = header.customer_id
