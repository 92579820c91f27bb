WITH keys (table_name, key, copies) AS (
    SELECT
        unnest([
            'raw_customers', 'raw_products', 'raw_orders', 'raw_shipments', 'raw_inventory',
            'raw_events_json'
        ]),
        NULL,
        0
    UNION ALL SELECT 'raw_customers', customer_id, count(*) FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'raw_products', product_id, count(*) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'raw_orders', order_id, count(*) FROM raw_orders GROUP BY ALL
    UNION ALL SELECT 'raw_shipments', shipment_id, count(*) FROM raw_shipments GROUP BY ALL
    UNION ALL SELECT 'raw_inventory', inventory_id, count(*) FROM raw_inventory GROUP BY ALL
    UNION ALL SELECT 'raw_events_json', event_id, count(*) FROM event_fields GROUP BY ALL
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    (sum(copies) FILTER (key IS NULL))::BIGINT AS null_key_count,
    count(*) FILTER (copies > 1) AS duplicate_key_count,
    CASE table_name
        WHEN 'raw_orders'
            THEN (SELECT count(*) FROM raw_orders ANTI JOIN raw_customers USING (customer_id))
        WHEN 'raw_shipments'
            THEN (SELECT count(*) FROM raw_shipments ANTI JOIN raw_orders USING (order_id))
    END AS orphan_count,
    if(table_name = 'raw_shipments', (SELECT count(*) FROM delivery_before_shipment), NULL)
        AS invalid_count
FROM keys
GROUP BY table_name
