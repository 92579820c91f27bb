SELECT *, order_id IN (SELECT order_id FROM changed_orders) AS is_rebuilt
FROM rebuilt_facts
