WITH stored (table_name, readers, row_count, emails, unchanged_by_mask) AS (
    SELECT 'raw_customers', ['admin'], count(*), count(email), count(email) FROM raw_customers
    UNION ALL
    SELECT 'stg_customers', ['admin', 'operations'], count(*), count(email), count(email)
    FROM stg_customers
    UNION ALL
    SELECT
        'dim_customer',
        ['admin', 'operations', 'analyst'],
        count(*),
        count(customer.email),
        count(*) FILTER (shown.email = customer.email)
    FROM customer_members AS customer
    JOIN masked_customers AS shown USING (customer_id)
    WHERE role_name = 'analyst'
)
SELECT
    role_name,
    table_name,
    list_contains(readers, role_name) AS can_read,
    if(can_read, row_count, NULL) AS row_count,
    if(can_read, if(role_name = 'admin', emails, unchanged_by_mask), NULL) AS clear_email_count
FROM (SELECT *, unnest(['admin', 'operations', 'analyst', 'other']) AS role_name FROM stored)
