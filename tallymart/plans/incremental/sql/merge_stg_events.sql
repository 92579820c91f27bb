SELECT * FROM stg_events ANTI JOIN deciding_event_changes USING (event_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, committed_at, change_type, is_update)
FROM deciding_event_changes
WHERE change_type = 'INSERT'
