SELECT
    count(number) AS numeric_phone_count,
    min(number) AS min_phone,
    max(number) AS max_phone,
    sum(number) / count(number) AS avg_phone,
    min(phone_length) AS min_phone_length,
    max(phone_length) AS max_phone_length,
    min(name_length) AS min_name_length,
    max(name_length) AS max_name_length,
    avg(name_length) AS avg_name_length
FROM (
    SELECT
        if(phone SIMILAR TO '[0-9]{1,18}', phone, NULL)::BIGINT AS number,
        length(phone)::INTEGER AS phone_length,
        length(customer_name)::INTEGER AS name_length
    FROM raw_customers
)
