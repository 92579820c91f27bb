WITH shipped AS (
    SELECT DISTINCT * REPLACE (try_strptime(shipment_date, '%m/%d/%Y')::DATE AS shipment_date)
    FROM shipment_changes
    WHERE change_type = 'INSERT'
        AND shipment_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}'
        AND shipment_date NOT LIKE '%/0000'
),
ordered AS (
    SELECT DISTINCT * REPLACE (try_strptime(order_date, '%m/%d/%Y')::DATE AS order_date)
    FROM order_changes
    WHERE change_type = 'INSERT'
        AND order_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}'
        AND order_date NOT LIKE '%/0000'
)
SELECT
    shipped.change_id AS shipment_change_id,
    ordered.change_id AS order_change_id,
    shipment_id,
    order_id,
    shipment_date,
    order_date
FROM shipped
JOIN ordered USING (order_id)
WHERE shipment_date < order_date
    AND shipped.committed_at BETWEEN ordered.committed_at - INTERVAL 48 HOURS
        AND ordered.committed_at + INTERVAL 48 HOURS
