WITH unchanged AS (
    SELECT 'dim_customer', count(*), NULL, count(DISTINCT email)
    FROM masked_customers
    WHERE role_name = 'analyst'
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM calendar_days
)
SELECT * REPLACE (control_total::DECIMAL(22, 2) AS control_total)
FROM (
    SELECT unnest([1, 2]), * FROM unchanged
    UNION ALL SELECT 1, 'dim_warehouse', count(*), NULL, NULL FROM warehouse_members
    UNION ALL SELECT 2, 'dim_warehouse', count(*), NULL, NULL FROM merged_warehouse_members
    UNION ALL SELECT 1, 'fact_order', count(*), ifnull(sum(line_total), 0), NULL FROM fact_order
    UNION ALL SELECT 2, 'fact_order', count(*), ifnull(sum(line_total), 0), NULL FROM rebuilt_facts
    UNION ALL
    SELECT 1, 'dim_product', count(*), ifnull(sum(total_stock_quantity), 0), NULL
    FROM product_members
    UNION ALL
    SELECT 2, 'dim_product', count(DISTINCT product_id), ifnull(sum(stock_quantity), 0), NULL
    FROM product_members
    LEFT JOIN merge_stg_inventory USING (product_id)
    UNION ALL
    SELECT 1, 'inventory_reconciliation', count(*), ifnull(sum(total_qty_ordered), 0), NULL
    FROM inventory_reconciliation
    UNION ALL
    SELECT 2, 'inventory_reconciliation', count(*), ifnull(sum(total_qty_ordered), 0), NULL
    FROM refreshed_reconciliation
) AS exported (export_run, table_name, row_count, control_total, distinct_email_count)
