SELECT
    change_type,
    count(*) OVER (PARTITION BY customer_id) = 2 AS is_update,
    * EXCLUDE (change_type)
FROM (
    SELECT 'DELETE' AS change_type, * FROM (FROM customer_members EXCEPT FROM next_customer_members)
    UNION ALL
    SELECT 'INSERT', * FROM (FROM next_customer_members EXCEPT FROM customer_members)
)
