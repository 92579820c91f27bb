SELECT product_id, trim(COLUMNS(['product_name', 'category', 'sub_category']), ' '), price
FROM raw_products
