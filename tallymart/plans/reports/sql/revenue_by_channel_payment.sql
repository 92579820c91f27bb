SELECT
    channel,
    payment_method,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM raw_orders
GROUP BY ALL
