SELECT
    order_id,
    bool_or(cause = 'order') AS by_order,
    bool_or(cause = 'shipment') AS by_shipment,
    bool_or(cause = 'event') AS by_event
FROM (
    SELECT order_id, 'order' AS cause FROM order_changes
    UNION SELECT order_id, 'shipment' FROM shipment_changes
    UNION
    SELECT order_id, 'shipment' FROM raw_shipments SEMI JOIN shipment_changes USING (shipment_id)
    UNION SELECT order_id, 'event' FROM event_documents WHERE change_id IS NOT NULL
    UNION
    SELECT order_id, 'event'
    FROM stg_events
    WHERE event_id IN (SELECT event_id FROM event_documents WHERE change_id IS NOT NULL)
)
WHERE order_id IS NOT NULL
GROUP BY ALL
