WITH declared (table_name, column_name) AS (
    SELECT 'raw_customers', unnest([
        'customer_id', 'customer_name', 'email', 'phone', 'city', 'state', 'region',
        'customer_segment'
    ])
    UNION ALL
    SELECT 'raw_products', unnest([
        'product_id', 'product_name', 'category', 'sub_category', 'price'
    ])
    UNION ALL
    SELECT 'raw_orders', unnest([
        'order_id', 'customer_id', 'order_date', 'order_status', 'total_amount', 'payment_method',
        'channel'
    ])
    UNION ALL
    SELECT 'raw_shipments', unnest([
        'shipment_id', 'order_id', 'warehouse_id', 'shipment_date', 'delivery_date',
        'shipment_status'
    ])
    UNION ALL
    SELECT 'raw_inventory', unnest([
        'inventory_id', 'product_id', 'warehouse_id', 'stock_quantity', 'reorder_level',
        'last_updated'
    ])
    UNION ALL
    SELECT 'raw_events_json', unnest([
        'event_id', 'order_id', 'event_type', 'event_timestamp', 'event_status'
    ])
)
SELECT
    declared.*,
    count(cell.column_name) AS row_count,
    count(cell.column_name) - count(column_value) AS null_count,
    count(DISTINCT column_value) AS distinct_count
FROM declared
LEFT JOIN source_cells AS cell USING (table_name, column_name)
GROUP BY ALL
