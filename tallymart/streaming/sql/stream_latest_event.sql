SELECT DISTINCT ON (order_id)
    *, count(DISTINCT event_id) OVER (PARTITION BY order_id) AS event_count
FROM merge_stg_events
ORDER BY event_timestamp DESC, event_id DESC, event_type DESC NULLS LAST, event_status DESC
