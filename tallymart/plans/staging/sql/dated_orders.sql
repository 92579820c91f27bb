-- The raw orders with order_date parsed and all else as it came.
SELECT * REPLACE (
    CASE WHEN order_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND order_date NOT LIKE '%/0000'
        THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_date
)
FROM raw_orders
