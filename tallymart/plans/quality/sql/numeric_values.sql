-- All amounts, prices, stock and reorder levels, and one null each so that no column is absent.
SELECT
    unnest(['total_amount', 'price', 'stock_quantity', 'reorder_level']) AS column_name,
    NULL::DECIMAL(12, 2) AS number
UNION ALL SELECT 'total_amount', total_amount FROM raw_orders
UNION ALL SELECT 'price', price FROM raw_products
UNION ALL SELECT 'stock_quantity', stock_quantity FROM raw_inventory
UNION ALL SELECT 'reorder_level', reorder_level FROM raw_inventory
