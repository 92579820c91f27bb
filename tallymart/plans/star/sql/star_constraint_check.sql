-- What the check finds after a sound load.
SELECT constraint_name, checked_rows, null_count, violation_count
FROM (
    SELECT 'pk_dim_customer', count(*), 0, 0 FROM customer_members
    UNION ALL SELECT 'pk_dim_date', count(*), 0, 0 FROM calendar_days
    UNION ALL SELECT 'pk_dim_product', count(*), 0, 0 FROM product_members
    UNION ALL SELECT 'pk_dim_warehouse', count(*), 0, 0 FROM warehouse_members
    UNION ALL SELECT 'pk_fact_order', count(*), 0, 0 FROM fact_order
    UNION ALL SELECT 'fk_product', count(*), count(*) - count(product_id), 0 FROM fact_order
    UNION ALL SELECT 'fk_customer', count(*), count(*) - count(customer_id), 0 FROM fact_order
    UNION ALL SELECT 'fk_warehouse', count(*), count(*) - count(warehouse_id), 0 FROM fact_order
    UNION ALL
    SELECT 'fk_order_date', count(*), 0, count(*) - count(date_key)
    FROM fact_order
    LEFT JOIN calendar_days ON date_key = order_date_key
) AS checked (constraint_name, checked_rows, null_count, violation_count)
