-- A role bound to an environment reads what its general role reads, but only there, and sees every
-- email of the dimension as asterisks.
SELECT
    environment,
    concat_ws('_', home, role_name) AS role_name,
    table_name,
    is_admitted AS can_read,
    if(is_admitted, row_count, NULL) AS row_count,
    CASE
        WHEN NOT is_admitted THEN NULL
        WHEN home IS NULL OR table_name <> 'dim_customer' THEN clear_email_count
        ELSE (SELECT count(*) FROM customer_members WHERE email = '********')
    END AS clear_email_count
FROM (
    SELECT *, can_read AND coalesce(home, environment) = environment AS is_admitted
    FROM (
        SELECT *, unnest([NULL, 'dev', 'test', 'prod']) AS home
        FROM (SELECT *, unnest(['dev', 'test', 'prod']) AS environment FROM role_layer_access)
        WHERE role_name <> 'other'
    )
)
