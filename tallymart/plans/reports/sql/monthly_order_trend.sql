SELECT
    order_month,
    grouping(channel) = 1 AS all_channels,
    channel,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM dated_orders)
GROUP BY order_month, ROLLUP (channel)
