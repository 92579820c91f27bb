SELECT 'duplicate_keys' AS check_name, count(*) AS finding_count FROM duplicate_keys
UNION ALL
SELECT 'duplicate_order_groups', count(*) FROM duplicate_keys WHERE table_name = 'raw_orders'
UNION ALL SELECT 'invalid_emails', count(*) FROM invalid_emails
UNION ALL SELECT 'invalid_values', count(*) FROM invalid_values
UNION ALL SELECT 'malformed_events', count(*) FROM malformed_events
UNION ALL SELECT 'low_stock', count(*) FROM low_stock
UNION ALL SELECT 'orphan_rows', count(*) FROM orphan_rows
UNION ALL SELECT 'delivery_before_shipment', count(*) FROM delivery_before_shipment
UNION ALL SELECT 'shipment_before_order', count(*) FROM shipment_before_order
UNION ALL SELECT 'event_before_order', count(*) FROM event_before_order
UNION ALL SELECT 'orders_without_shipments', count(*) FROM orders_without_shipments
UNION ALL SELECT 'orders_without_events', count(*) FROM orders_without_events
UNION ALL SELECT 'delivered_without_delivery', count(*) FROM delivered_without_delivery
UNION ALL SELECT 'cancelled_but_shipped', count(*) FROM cancelled_but_shipped
