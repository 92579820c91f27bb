SELECT DISTINCT ON (shipment_id) * REPLACE (
    CASE WHEN shipment_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND shipment_date NOT LIKE '%/0000'
        THEN try_strptime(shipment_date, '%m/%d/%Y')::DATE END AS shipment_date,
    CASE WHEN delivery_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND delivery_date NOT LIKE '%/0000'
        THEN try_strptime(delivery_date, '%m/%d/%Y')::DATE END AS delivery_date,
    upper(trim(shipment_status, ' ')) AS shipment_status
)
FROM shipment_changes
WHERE shipment_id IS NOT NULL
    AND (change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update)
ORDER BY change_id DESC
