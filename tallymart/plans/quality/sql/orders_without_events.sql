SELECT order_id, order_status, order_date
FROM dated_orders ANTI JOIN event_fields USING (order_id)
