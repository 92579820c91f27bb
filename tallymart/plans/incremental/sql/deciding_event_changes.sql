SELECT DISTINCT ON (event_id) *
FROM valid_events
WHERE change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update
ORDER BY change_id DESC
