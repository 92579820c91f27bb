-- The landed and logged events that meet the staging rules, cleaned.
SELECT * EXCLUDE (raw, event_time) REPLACE (
    upper(trim(event_type, ' ')) AS event_type,
    event_time AS event_timestamp,
    upper(trim(event_status, ' ')) AS event_status
)
FROM event_documents
WHERE COLUMNS(['event_id', 'order_id', 'event_time']) IS NOT NULL
    AND upper(trim(event_status, ' ')) IN ('SUCCESS', 'FAILED')
