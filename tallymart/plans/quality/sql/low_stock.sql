SELECT * FROM raw_inventory WHERE stock_quantity <= reorder_level
