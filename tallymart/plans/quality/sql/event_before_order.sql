SELECT event_id, order_id, event_type, event_time AS event_timestamp, event_status, order_date
FROM event_fields
JOIN dated_orders USING (order_id)
WHERE event_time::DATE < order_date
