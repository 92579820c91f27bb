WITH ids (table_name, id, side) AS (
    SELECT unnest(['stg_orders', 'stg_shipments', 'stg_inventory', 'stg_events']), NULL, 'none'
    UNION ALL SELECT 'stg_orders', order_id, 'before' FROM stg_orders
    UNION ALL SELECT 'stg_orders', order_id, 'after' FROM merge_stg_orders
    UNION ALL SELECT 'stg_orders', order_id, change_type FROM deciding_order_changes
    UNION ALL SELECT 'stg_shipments', shipment_id, 'before' FROM stg_shipments
    UNION ALL SELECT 'stg_shipments', shipment_id, 'after' FROM merge_stg_shipments
    UNION ALL SELECT 'stg_shipments', shipment_id, change_type FROM deciding_shipment_changes
    UNION ALL SELECT 'stg_inventory', inventory_id, 'before' FROM stg_inventory
    UNION ALL SELECT 'stg_inventory', inventory_id, 'after' FROM merge_stg_inventory
    UNION ALL SELECT 'stg_inventory', inventory_id, change_type FROM deciding_inventory_changes
    UNION ALL SELECT 'stg_events', event_id, 'before' FROM stg_events
    UNION ALL SELECT 'stg_events', event_id, 'after' FROM merge_stg_events
    UNION ALL SELECT 'stg_events', event_id, change_type FROM deciding_event_changes
),
per_id AS (
    SELECT
        table_name,
        id,
        count(*) FILTER (side = 'before') AS had,
        count(*) FILTER (side = 'after') AS has,
        bool_or(side = 'INSERT') AS was_written
    FROM ids
    GROUP BY ALL
)
SELECT
    table_name,
    sum(had)::BIGINT AS rows_before,
    count(id) FILTER (had = 0 AND has > 0) AS inserted_ids,
    count(id) FILTER (had > 0 AND was_written) AS updated_ids,
    count(id) FILTER (had > 0 AND has = 0) AS deleted_ids,
    sum(has)::BIGINT AS rows_after
FROM per_id
GROUP BY ALL
