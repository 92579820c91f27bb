WITH declared AS (
    SELECT
        table_name,
        unnest(map_keys(widths)) AS column_name,
        unnest(map_values(widths)) AS declared_width
    FROM (
        VALUES
            ('stg_customers', MAP {
                'customer_id': 10, 'customer_name': 100, 'email': 150, 'phone': 20,
                'city': 50, 'state': 10, 'region': 20, 'customer_segment': 20
            }),
            ('stg_orders', MAP {
                'order_id': 10, 'customer_id': 10, 'order_status': 20, 'payment_method': 20,
                'channel': 10
            }),
            ('stg_products', MAP {
                'product_id': 10, 'product_name': 100, 'category': 50, 'sub_category': 50
            }),
            ('stg_shipments', MAP {
                'shipment_id': 20, 'order_id': 20, 'warehouse_id': 10, 'shipment_status': 20
            }),
            ('stg_inventory', MAP {'inventory_id': 10, 'product_id': 10, 'warehouse_id': 10}),
            ('stg_events', MAP {
                'event_id': 20, 'order_id': 20, 'event_type': 30, 'event_status': 20
            })
    ) AS tables (table_name, widths)
),
staged AS (
    SELECT 'stg_customers' AS table_name, to_json(stg_customers) AS cells FROM stg_customers
    UNION ALL SELECT 'stg_orders', to_json(stg_orders) FROM stg_orders
    UNION ALL SELECT 'stg_products', to_json(stg_products) FROM stg_products
    UNION ALL SELECT 'stg_shipments', to_json(stg_shipments) FROM stg_shipments
    UNION ALL SELECT 'stg_inventory', to_json(stg_inventory) FROM stg_inventory
    UNION ALL SELECT 'stg_events', to_json(stg_events) FROM stg_events
)
SELECT
    declared.*,
    max(length(cells ->> column_name))::INTEGER AS max_length,
    count(*) FILTER (length(cells ->> column_name) > declared_width) AS too_long_count
FROM declared
LEFT JOIN staged USING (table_name)
GROUP BY ALL
