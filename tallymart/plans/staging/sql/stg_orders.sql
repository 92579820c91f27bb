SELECT * REPLACE (
    upper(trim(order_status, ' ')) AS order_status,
    upper(trim(payment_method, ' ')) AS payment_method,
    upper(trim(channel, ' ')) AS channel
)
FROM dated_orders
WHERE order_date IS NOT NULL
    AND total_amount > 0
    AND upper(trim(order_status, ' '))
        IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
