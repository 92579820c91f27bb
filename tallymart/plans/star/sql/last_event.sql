SELECT DISTINCT ON (order_id) *
FROM stg_events
ORDER BY event_timestamp DESC, event_id DESC, event_type DESC NULLS LAST, event_status DESC
