SELECT
    order_id || '-' || line_number AS order_item_id, order_id, line_number, line_count, total_amount
FROM (
    SELECT *, unnest(generate_series(1, line_count))::INTEGER AS line_number
    FROM (
        SELECT *, (('0x' || md5(order_id)[:8])::BIGINT % 3 + 1)::INTEGER AS line_count
        FROM unique_orders
    )
)
