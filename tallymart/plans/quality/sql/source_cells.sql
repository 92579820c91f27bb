-- Every value of the six raw tables as text, nulls included. Events count by their five fields.
SELECT 'raw_customers' AS table_name, *
FROM raw_customers UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_orders', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_shipments', *
FROM raw_shipments UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_inventory', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_inventory)
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_events_json', *
FROM (SELECT * EXCLUDE (event_time, raw) FROM event_fields)
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
