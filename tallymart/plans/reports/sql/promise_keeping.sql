WITH promises AS (
    SELECT order_id, min(promised) AS promised
    FROM (
        SELECT order_id, try_strptime(promised_date, '%m/%d/%Y')::DATE AS promised
        FROM order_promises
        WHERE promised_date SIMILAR TO '\d\d?/\d\d?/\d{4}'
    )
    JOIN unique_orders USING (order_id)
    WHERE promised >= order_date
    GROUP BY order_id
)
SELECT
    date_trunc('week', order_date)::DATE AS order_week,
    warehouse_id,
    count(*) AS order_count,
    count(*) FILTER (is_due AND arrived <= promised) AS on_time_count,
    count(*) FILTER (is_due AND arrived > promised) AS late_count,
    count(*) FILTER (is_due AND arrived IS NULL) AS unfulfilled_count,
    count(*) FILTER (NOT is_due) AS not_due_count,
    on_time_count / nullif(order_count - not_due_count, 0) AS on_time_rate
FROM (
    SELECT
        *,
        promised <= today AS is_due,
        CASE WHEN is_valid AND shipment_status = 'DELIVERED' AND delivery_date <= today
            THEN delivery_date END AS arrived
    FROM unique_orders
    JOIN promises USING (order_id)
    LEFT JOIN best_shipment USING (order_id),
        (SELECT max(order_date) AS today FROM trading_days)
    WHERE order_status <> 'CANCELLED'
)
GROUP BY order_week, warehouse_id
