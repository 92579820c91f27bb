WITH numbers (column_name, number, rest) AS (
    SELECT 'total_amount', total_amount::DECIMAL(12, 2), '5000+' FROM raw_orders
    UNION ALL SELECT 'price', price, '1000+' FROM raw_products
    UNION ALL SELECT 'stock_quantity', stock_quantity, '500+' FROM raw_inventory
),
ranges (measured, label, low, high) AS (
    VALUES
        ('stock_quantity', '0-50', 0, 50),
        ('stock_quantity', '51-100', 51, 100),
        ('stock_quantity', '101-200', 101, 200),
        ('stock_quantity', '201-500', 201, 500),
        ('total_amount', 'Under 100', -99999999.99, 99.99),
        ('total_amount', '100-499', 100, 499),
        ('total_amount', '500-999', 500, 999),
        ('total_amount', '1000-4999', 1000, 4999),
        ('price', 'Under 50', -99999999.99, 49.99),
        ('price', '50-99', 50, 99),
        ('price', '100-249', 100, 249),
        ('price', '250-499', 250, 499),
        ('price', '500-999', 500, 999)
)
SELECT column_name, coalesce(label, rest) AS bucket, count(*) AS row_count
FROM numbers
LEFT JOIN ranges ON measured = column_name AND number BETWEEN low AND high
GROUP BY ALL
