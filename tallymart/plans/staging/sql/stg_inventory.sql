SELECT * REPLACE (last_updated::DATE AS last_updated)
FROM raw_inventory
WHERE product_id IS NOT NULL AND stock_quantity >= 0 AND reorder_level >= 0
