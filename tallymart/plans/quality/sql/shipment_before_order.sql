SELECT dated_shipments.*, order_date
FROM dated_shipments
JOIN dated_orders USING (order_id)
WHERE shipment_date < order_date
