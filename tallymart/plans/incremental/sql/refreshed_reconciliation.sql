WITH ordered AS (
    SELECT
        product_id,
        warehouse_id,
        sum(quantity)::BIGINT AS units,
        count(*) AS lines,
        max(full_date) AS last_order_date
    FROM rebuilt_facts
    LEFT JOIN calendar_days ON date_key = order_date_key
    GROUP BY ALL
)
SELECT
    product_id,
    warehouse_id,
    ifnull(stock, 0) AS stock_quantity,
    ifnull(threshold, 0) AS reorder_level,
    ifnull(units, 0) AS total_qty_ordered,
    ifnull(lines, 0) AS order_line_count,
    counted_on AS inventory_last_updated,
    last_order_date,
    stock IS NULL AS missing_from_inventory,
    if(missing_from_inventory, false, units > stock) AS demand_exceeds_stock,
    (last_order_date - counted_on > 30) IS TRUE AS stale_inventory,
    CASE
        WHEN missing_from_inventory THEN 'NO_INVENTORY_RECORD'
        WHEN demand_exceeds_stock THEN 'DEMAND_EXCEEDS_STOCK'
        WHEN stock <= threshold THEN 'BELOW_REORDER_LEVEL'
        WHEN stock > 3::BIGINT * threshold THEN 'OVERSTOCK'
        ELSE 'OK'
    END AS reconciliation_status
FROM merge_stg_inventory
    AS stocked (inventory_id, product_id, warehouse_id, stock, threshold, counted_on)
FULL JOIN ordered USING (product_id, warehouse_id)
