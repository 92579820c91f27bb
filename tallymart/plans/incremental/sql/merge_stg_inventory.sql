SELECT * FROM stg_inventory ANTI JOIN deciding_inventory_changes USING (inventory_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, committed_at, change_type, is_update)
FROM deciding_inventory_changes
WHERE change_type = 'INSERT'
