SELECT 'raw_orders' AS table_name, order_id AS record_id, customer_id AS parent_id
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'raw_inventory', inventory_id, product_id
FROM raw_inventory ANTI JOIN raw_products USING (product_id)
UNION ALL
SELECT 'raw_shipments', shipment_id, order_id
FROM raw_shipments ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'raw_events_json', event_id, order_id
FROM event_fields ANTI JOIN raw_orders USING (order_id)
