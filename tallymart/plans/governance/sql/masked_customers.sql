SELECT role_name, customer.* EXCLUDE (role_name) REPLACE (
    CASE role_name
        WHEN 'admin' THEN email
        WHEN 'other' THEN '********'
        ELSE if(email LIKE '_%@%', '*****@' || string_split(email, '@')[-1], email)
    END AS email,
    if(role_name = 'admin', phone, 'XXX-XXX-XXXX') AS phone
)
FROM (
    SELECT *, unnest(['admin', 'analyst', 'operations', 'other']) AS role_name FROM customer_members
) AS customer
