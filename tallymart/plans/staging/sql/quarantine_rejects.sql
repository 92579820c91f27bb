SELECT *
FROM (
    SELECT
        'ORDERS' AS entity,
        order_id AS record_id,
        CASE
            WHEN order_date IS NULL THEN 'UNPARSEABLE_DATE'
            WHEN coalesce(total_amount, 0) <= 0 THEN 'INVALID_AMOUNT'
            WHEN coalesce(upper(trim(order_status, ' ')), '')
                NOT IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
                THEN 'UNKNOWN_STATUS'
        END AS rejection_reason
    FROM dated_orders
    UNION ALL
    SELECT
        'INVENTORY',
        inventory_id,
        CASE
            WHEN product_id IS NULL THEN 'MISSING_PRODUCT'
            WHEN coalesce(stock_quantity, -1) < 0 THEN 'INVALID_STOCK'
            WHEN coalesce(reorder_level, -1) < 0 THEN 'INVALID_REORDER_LEVEL'
        END
    FROM raw_inventory
    UNION ALL
    SELECT
        'EVENTS',
        event_id,
        CASE
            WHEN event_id IS NULL THEN 'MISSING_EVENT_ID'
            WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
            WHEN event_time IS NULL THEN 'UNPARSEABLE_TIMESTAMP'
            WHEN coalesce(upper(trim(event_status, ' ')), '') NOT IN ('SUCCESS', 'FAILED')
                THEN 'UNKNOWN_STATUS'
        END
    FROM event_fields
)
WHERE rejection_reason IS NOT NULL
