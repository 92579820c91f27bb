SELECT
    * EXCLUDE (table_rows),
    ((row_count * 20000 + table_rows) // (2 * table_rows) * 0.01)::DECIMAL(5, 2) AS pct
FROM (
    SELECT
        table_name,
        column_name,
        column_value,
        count(*) AS row_count,
        (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS table_rows
    FROM source_cells
    WHERE column_name IN (
            'customer_segment', 'region', 'state', 'category', 'sub_category',
            'order_status', 'payment_method', 'channel', 'shipment_status'
        )
        OR table_name = 'raw_shipments' AND column_name = 'warehouse_id'
    GROUP BY table_name, column_name, column_value
)
