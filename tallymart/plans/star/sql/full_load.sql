SELECT table_name, row_count, control_total::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'stg_orders', count(*), ifnull(sum(total_amount), 0) FROM stg_orders
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_products', count(*), ifnull(sum(price), 0) FROM stg_products
    UNION ALL SELECT 'stg_shipments', count(*), NULL FROM stg_shipments
    UNION ALL SELECT 'stg_inventory', count(*), ifnull(sum(stock_quantity), 0) FROM stg_inventory
    UNION ALL SELECT 'stg_events', count(*), NULL FROM stg_events
    UNION ALL SELECT 'stg_order_items', count(*), ifnull(sum(line_total), 0) FROM stg_order_items
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM customer_members
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'dim_product', count(*), ifnull(sum(price), 0) FROM product_members
    UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM warehouse_members
    UNION ALL SELECT 'fact_order', count(*), ifnull(sum(line_total), 0) FROM fact_order
    UNION ALL
    SELECT 'inventory_reconciliation', count(*), ifnull(sum(total_qty_ordered), 0)
    FROM inventory_reconciliation
) AS loaded (table_name, row_count, control_total)
