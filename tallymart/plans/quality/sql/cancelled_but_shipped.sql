SELECT order_id, order_status, shipment_status, shipment_date
FROM raw_orders
JOIN dated_shipments USING (order_id)
WHERE upper(trim(order_status, ' ')) = 'CANCELLED'
