SELECT * FROM stg_orders ANTI JOIN deciding_order_changes USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, committed_at, change_type, is_update)
FROM deciding_order_changes
WHERE change_type = 'INSERT'
