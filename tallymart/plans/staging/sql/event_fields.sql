-- The landed events: their five fields as uncleaned text, their parsed time and their JSON.
SELECT event_id, order_id, event_type, event_timestamp, event_status, event_time, raw
FROM event_documents
WHERE change_id IS NULL
