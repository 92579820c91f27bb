SELECT
    raw,
    event_id IS NULL AS no_event_id,
    order_id IS NULL AS no_order_id,
    event_type IS NULL AS no_event_type,
    event_time IS NULL AS no_timestamp
FROM event_fields
WHERE no_event_id OR no_order_id OR no_event_type OR no_timestamp
