SELECT DISTINCT ON (inventory_id) * REPLACE (last_updated::DATE AS last_updated)
FROM inventory_changes
WHERE inventory_id IS NOT NULL
    AND product_id IS NOT NULL
    AND stock_quantity >= 0
    AND reorder_level >= 0
    AND (change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update)
ORDER BY change_id DESC
