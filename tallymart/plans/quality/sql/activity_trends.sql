SELECT *, count(*) AS row_count
FROM (
    SELECT 'shipments_by_month', date_trunc('month', shipment_date)::DATE FROM dated_shipments
    UNION ALL
    SELECT 'inventory_updates_by_day', last_updated::DATE FROM raw_inventory
) AS periods (series, period_start)
GROUP BY ALL
