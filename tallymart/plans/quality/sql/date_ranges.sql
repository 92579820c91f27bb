WITH days (column_name, day) AS (
    SELECT 'order_date', order_date FROM dated_orders
    UNION ALL SELECT 'shipment_date', shipment_date FROM dated_shipments
    UNION ALL SELECT 'delivery_date', delivery_date FROM dated_shipments
    UNION ALL SELECT 'last_updated', last_updated::DATE FROM raw_inventory
    UNION ALL SELECT 'event_timestamp', event_time::DATE FROM event_fields
),
declared (column_name) AS (
    SELECT unnest([
        'order_date', 'shipment_date', 'delivery_date', 'last_updated', 'event_timestamp'
    ])
)
SELECT
    declared.column_name,
    min(day) AS earliest_date,
    max(day) AS latest_date,
    (max(day) - min(day))::INTEGER AS span_days,
    count(days.column_name) - count(day) AS missing_count
FROM declared
LEFT JOIN days USING (column_name)
GROUP BY ALL
