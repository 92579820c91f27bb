WITH ends AS (
    SELECT
        order_id,
        if(min_by(change_type, change_id) = 'DELETE', min_by(image, change_id), NULL) AS old_image,
        if(max_by(change_type, change_id) = 'INSERT', max_by(image, change_id), NULL) AS new_image
    FROM (
        SELECT
            *,
            struct_pack(
                customer_id, order_date, order_status, total_amount, payment_method, channel
            ) AS image
        FROM order_changes
        WHERE order_id IS NOT NULL
    )
    GROUP BY order_id
    HAVING old_image IS DISTINCT FROM new_image
)
SELECT order_id, 'DELETE' AS change_type, new_image IS NOT NULL AS is_update, unnest(old_image)
FROM ends
WHERE old_image IS NOT NULL
UNION ALL
SELECT order_id, 'INSERT', old_image IS NOT NULL, unnest(new_image)
FROM ends
WHERE new_image IS NOT NULL
