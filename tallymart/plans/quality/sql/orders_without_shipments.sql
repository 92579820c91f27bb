SELECT order_id, customer_id, order_date, order_status
FROM dated_orders ANTI JOIN raw_shipments USING (order_id)
