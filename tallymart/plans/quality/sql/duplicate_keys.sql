SELECT table_name, column_name, column_value AS key_value, count(*) AS duplicate_count
FROM source_cells
WHERE table_name || '.' || column_name IN (
        'raw_customers.customer_id', 'raw_products.product_id', 'raw_products.product_name',
        'raw_orders.order_id', 'raw_shipments.shipment_id', 'raw_inventory.inventory_id',
        'raw_events_json.event_id'
    )
    OR column_name = 'email' AND column_value IS NOT NULL
GROUP BY ALL
HAVING duplicate_count > 1
