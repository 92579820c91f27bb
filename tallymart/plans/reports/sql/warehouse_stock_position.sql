SELECT
    warehouse_id,
    count(*) AS sku_count,
    sum(stock_quantity)::BIGINT AS total_stock,
    count(*) FILTER (stock_quantity <= reorder_level) AS low_stock_sku_count
FROM raw_inventory
GROUP BY ALL
