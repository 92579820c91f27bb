SELECT
    'INVALID_PRICE' AS rule_name,
    product_id AS record_id,
    NULL AS text_value,
    price::DECIMAL(12, 2) AS number_value
FROM raw_products
WHERE (price > 0) IS NOT TRUE
UNION ALL
SELECT 'INVALID_AMOUNT', order_id, NULL, total_amount
FROM raw_orders
WHERE (total_amount > 0) IS NOT TRUE
UNION ALL
SELECT 'INVALID_STATUS', order_id, order_status, NULL
FROM raw_orders
WHERE upper(trim(order_status, ' '))
    NOT IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED', 'PROCESSING')
UNION ALL
SELECT 'NEGATIVE_STOCK', inventory_id, NULL, stock_quantity
FROM raw_inventory
WHERE stock_quantity < 0
