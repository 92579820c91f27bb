SELECT entity, raw_count, staged_count
FROM (
    VALUES
        ('CUSTOMERS', (SELECT count() FROM raw_customers), (SELECT count() FROM stg_customers)),
        ('ORDERS', (SELECT count() FROM raw_orders), (SELECT count() FROM stg_orders)),
        ('PRODUCTS', (SELECT count() FROM raw_products), (SELECT count() FROM stg_products)),
        ('SHIPMENTS', (SELECT count() FROM raw_shipments), (SELECT count() FROM stg_shipments)),
        ('INVENTORY', (SELECT count() FROM raw_inventory), (SELECT count() FROM stg_inventory)),
        ('EVENTS', (SELECT count() FROM raw_events_json), (SELECT count() FROM stg_events))
) AS counts (entity, raw_count, staged_count)
