-- The fact table with the ids that its dimension keys lead to.
SELECT
    order_item_id,
    order_id,
    product_id,
    known.customer_id,
    warehouse_id,
    strftime(order_date, '%Y%m%d')::BIGINT AS order_date_key,
    strftime(shipment_date, '%Y%m%d')::BIGINT AS shipment_date_key,
    strftime(delivery_date, '%Y%m%d')::BIGINT AS delivery_date_key,
    order_status,
    payment_method,
    channel,
    shipment_status,
    quantity,
    unit_price,
    line_total,
    total_amount AS order_total,
    delivery_date - shipment_date AS fulfillment_days,
    is_valid AND shipment_status = 'DELIVERED' AS is_fulfilled,
    is_valid AS is_valid_shipment,
    rejection_reason AS shipment_dq_reason,
    event_type AS latest_event_type,
    event_status AS latest_event_status
FROM unique_orders AS header
JOIN stg_order_items USING (order_id)
LEFT JOIN best_shipment USING (order_id)
LEFT JOIN last_event USING (order_id)
LEFT JOIN customer_members AS known ON known.customer_id = header.customer_id
