SELECT
    date_trunc('week', order_date)::DATE AS order_week,
    channel,
    count(*) AS order_count,
    count(*) FILTER (is_due AND days <= 7) AS on_time_count,
    count(*) FILTER (is_due AND days > 7) AS late_count,
    count(*) FILTER (is_due AND days IS NULL) AS unfulfilled_count,
    count(*) FILTER (NOT is_due) AS not_due_count,
    on_time_count / nullif(order_count - not_due_count, 0) AS on_time_rate
FROM (
    SELECT
        *,
        order_date + 7 <= today AS is_due,
        CASE WHEN is_valid AND shipment_status = 'DELIVERED' AND delivery_date <= today
            THEN delivery_date - order_date END AS days
    FROM unique_orders
    LEFT JOIN best_shipment USING (order_id),
        (SELECT max(order_date) AS today FROM trading_days)
    WHERE order_status <> 'CANCELLED'
)
GROUP BY order_week, channel
