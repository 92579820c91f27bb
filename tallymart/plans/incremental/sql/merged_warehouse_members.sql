-- The warehouse dimension after the upsert, without its keys.
SELECT *, false AS is_new FROM warehouse_members
UNION ALL
SELECT warehouse_id, coalesce(warehouse_name, 'Unknown'), coalesce(region, 'UNKNOWN'), true
FROM (
    SELECT warehouse_id FROM merge_stg_shipments
    UNION
    SELECT warehouse_id FROM merge_stg_inventory
    EXCEPT
    SELECT warehouse_id FROM warehouse_members
)
LEFT JOIN warehouse_sites USING (warehouse_id)
