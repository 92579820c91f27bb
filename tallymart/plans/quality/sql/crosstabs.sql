SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_customers', region, customer_segment FROM raw_customers
    UNION ALL SELECT 'raw_products', category, sub_category FROM raw_products
    UNION ALL SELECT 'raw_orders', channel, order_status FROM raw_orders
    UNION ALL SELECT 'raw_shipments', warehouse_id, shipment_status FROM raw_shipments
    UNION ALL SELECT 'raw_events_json', event_type, event_status FROM event_fields
) AS pairs (table_name, first_value, second_value)
GROUP BY ALL
