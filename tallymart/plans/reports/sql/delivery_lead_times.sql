SELECT
    CASE grouping(warehouse_id, shipment_status)
        WHEN 1 THEN 'WAREHOUSE' WHEN 2 THEN 'STATUS' ELSE 'ALL'
    END AS breakdown,
    coalesce(warehouse_id, shipment_status) AS group_value,
    count(*) AS shipment_count,
    min(days) AS min_days,
    max(days) AS max_days,
    sum(days) / count(days) AS avg_days,
    quantile_cont(days, 0.5) AS median_days,
    stddev_samp(days) AS stddev_days
FROM (SELECT *, (delivery_date - shipment_date)::INTEGER AS days FROM dated_shipments)
WHERE delivery_date IS NOT NULL
GROUP BY GROUPING SETS ((), (warehouse_id), (shipment_status))
