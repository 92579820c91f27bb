-- The later customer extract, cleaned, with the greatest row of each customer.
SELECT DISTINCT ON (customer_id) * REPLACE (
    upper(trim(state, ' ')) AS state,
    upper(trim(region, ' ')) AS region,
    upper(trim(customer_segment, ' ')) AS customer_segment
)
FROM raw_customers_next
WHERE customer_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
