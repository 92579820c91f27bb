-- The warehouse dimension without its keys.
SELECT
    warehouse_id,
    coalesce(warehouse_name, 'Unknown') AS warehouse_name,
    coalesce(region, 'UNKNOWN') AS region
FROM (SELECT warehouse_id FROM raw_shipments UNION SELECT warehouse_id FROM stg_inventory)
LEFT JOIN warehouse_sites USING (warehouse_id)
