SELECT
    'ORDERS' AS entity,
    order_id AS record_id,
    customer_id AS parent_id,
    order_date AS record_date,
    order_status AS status,
    total_amount::DECIMAL(12, 2) AS amount,
    NULL AS rejection_reason
FROM merge_stg_orders
UNION ALL
SELECT 'SHIPMENTS', shipment_id, order_id, shipment_date, shipment_status, NULL, rejection_reason
FROM merge_stg_shipments
UNION ALL
SELECT 'INVENTORY', inventory_id, product_id, last_updated, NULL, stock_quantity, NULL
FROM merge_stg_inventory
UNION ALL
SELECT 'EVENTS', event_id, order_id, event_timestamp::DATE, event_status, NULL, NULL
FROM merge_stg_events
