SELECT * REPLACE (
    upper(trim(state, ' ')) AS state,
    upper(trim(region, ' ')) AS region,
    upper(trim(customer_segment, ' ')) AS customer_segment
)
FROM raw_customers
