SELECT
    warehouse_id,
    coalesce(warehouse_name, 'Unknown') AS warehouse_name,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue,
    count(days) AS fulfilled_count,
    count(*) FILTER (NOT is_valid) AS invalid_shipment_count,
    count(days) / count(*) AS fulfillment_rate,
    sum(days) / count(days) AS avg_fulfillment_days
FROM (
    SELECT
        *,
        if(is_valid AND shipment_status = 'DELIVERED', delivery_date - shipment_date, NULL) AS days
    FROM unique_orders
    LEFT JOIN best_shipment USING (order_id)
)
LEFT JOIN warehouse_sites USING (warehouse_id)
GROUP BY ALL
