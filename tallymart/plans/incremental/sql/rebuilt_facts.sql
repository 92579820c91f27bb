-- The fact table as a full rebuild from the merged staged tables gives it.
WITH headers AS (
    SELECT DISTINCT ON (order_id) *, ('0x' || md5(order_id)[:8])::BIGINT % 3 + 1 AS line_count
    FROM merge_stg_orders
    WHERE order_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
),
picked AS (
    SELECT
        *,
        ('0x' || md5(order_item_id)[:8])::BIGINT % (SELECT nullif(count(*), 0) FROM unique_products)
            AS product_number
    FROM (
        SELECT *, order_id || '-' || unnest(generate_series(1, line_count)) AS order_item_id
        FROM headers
    )
),
priced AS (
    SELECT
        *,
        (total_amount * 100)::HUGEINT * (price * 100)::HUGEINT AS part,
        nullif(sum(price * 100) OVER (PARTITION BY order_id), 0)::HUGEINT AS whole
    FROM picked
    JOIN numbered_products USING (product_number)
),
parcels AS (
    SELECT DISTINCT ON (order_id) *
    FROM merge_stg_shipments
    ORDER BY
        NOT is_valid,
        shipment_date NULLS LAST,
        shipment_id NULLS LAST,
        warehouse_id NULLS LAST,
        delivery_date NULLS LAST,
        shipment_status NULLS LAST
),
latest AS (
    SELECT DISTINCT ON (order_id) *
    FROM merge_stg_events
    ORDER BY event_timestamp DESC, event_id DESC, event_type DESC NULLS LAST, event_status DESC
)
SELECT
    order_item_id,
    order_id,
    product_id,
    known.customer_id,
    warehouse_id,
    strftime(order_date, '%Y%m%d')::BIGINT AS order_date_key,
    strftime(shipment_date, '%Y%m%d')::BIGINT AS shipment_date_key,
    strftime(delivery_date, '%Y%m%d')::BIGINT AS delivery_date_key,
    order_status,
    payment_method,
    channel,
    shipment_status,
    if(line_count > 1, 1, NULL) AS quantity,
    price AS unit_price,
    try_cast(
        (quantity * sign(part * whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))))
            ::DECIMAL(30, 0) * 0.01
        AS DECIMAL(10, 2)
    ) AS line_total,
    total_amount AS order_total,
    delivery_date - shipment_date AS fulfillment_days,
    is_valid AND shipment_status = 'DELIVERED' AS is_fulfilled,
    is_valid AS is_valid_shipment,
    rejection_reason AS shipment_dq_reason,
    event_type AS latest_event_type,
    event_status AS latest_event_status
FROM priced
LEFT JOIN parcels USING (order_id)
LEFT JOIN latest USING (order_id)
LEFT JOIN customer_members AS known ON known.customer_id = priced.customer_id
