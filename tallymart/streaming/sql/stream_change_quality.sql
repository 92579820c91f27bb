WITH judged (log_name, change_id, committed_at, change_type, is_update, is_accepted) AS (
    SELECT
        'order_changes', change_id, committed_at, change_type, is_update,
        order_id IS NOT NULL AND change_id IN (SELECT change_id FROM valid_order_changes)
    FROM order_changes
    UNION
    SELECT
        'shipment_changes', change_id, committed_at, change_type, is_update,
        shipment_id IS NOT NULL
    FROM shipment_changes
    UNION
    SELECT
        'inventory_changes', change_id, committed_at, change_type, is_update,
        inventory_id IS NOT NULL AND product_id IS NOT NULL
            AND stock_quantity >= 0 AND reorder_level >= 0
    FROM inventory_changes
    UNION
    SELECT
        'event_changes', change_id, committed_at, change_type, is_update,
        change_id IN (SELECT change_id FROM valid_events)
    FROM event_changes
)
SELECT
    log_name,
    time_bucket(INTERVAL 5 MINUTES, committed_at) AS window_start,
    count(*) FILTER (change_type = 'INSERT' AND NOT is_update) AS insert_count,
    count(*) FILTER (change_type = 'INSERT' AND is_update) AS update_count,
    count(*) FILTER (change_type = 'DELETE') AS delete_count,
    count(*) FILTER (is_accepted IS NOT TRUE) AS rejected_count
FROM judged
WHERE change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update
GROUP BY ALL
