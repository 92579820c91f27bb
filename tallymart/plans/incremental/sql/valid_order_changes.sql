-- The order changes that meet the staging rules, cleaned.
SELECT *
FROM (
    SELECT * REPLACE (
        try_strptime(order_date, '%m/%d/%Y')::DATE AS order_date,
        upper(trim(order_status, ' ')) AS order_status,
        upper(trim(payment_method, ' ')) AS payment_method,
        upper(trim(channel, ' ')) AS channel
    )
    FROM order_changes
    WHERE order_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND order_date NOT LIKE '%/0000'
)
WHERE order_date IS NOT NULL
    AND total_amount > 0
    AND order_status IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
