SELECT event_id, order_id, event_type, event_timestamp, event_status
FROM valid_events
WHERE change_id IS NULL
