SELECT
    (row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS LAST))::INTEGER AS place,
    customer_id,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS total_spent
FROM raw_orders
GROUP BY customer_id
QUALIFY place <= 10
