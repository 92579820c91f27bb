SELECT order_id, order_status, shipment_status
FROM raw_orders
LEFT JOIN raw_shipments USING (order_id)
WHERE upper(trim(order_status, ' ')) = 'DELIVERED'
    AND upper(trim(shipment_status, ' ')) IS DISTINCT FROM 'DELIVERED'
