SELECT
    order_status,
    shipment_status,
    is_valid AS is_valid_shipment,
    event_type AS latest_event_type,
    event_status AS latest_event_status,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM unique_orders
LEFT JOIN best_shipment USING (order_id)
LEFT JOIN last_event USING (order_id)
GROUP BY ALL
