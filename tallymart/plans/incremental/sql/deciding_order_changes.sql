SELECT DISTINCT ON (order_id) *
FROM valid_order_changes
WHERE order_id IS NOT NULL AND (change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update)
ORDER BY change_id DESC
