-- The date dimension for the default reporting period.
SELECT
    strftime(full_date, '%Y%m%d')::BIGINT AS date_key,
    full_date,
    strftime(full_date, '%d')::INTEGER AS day,
    strftime(full_date, '%m')::INTEGER AS month,
    strftime(full_date, '%b') AS month_name,
    quarter(full_date)::INTEGER AS quarter,
    strftime(full_date, '%Y')::INTEGER AS year,
    strftime(full_date, '%a') AS day_of_week,
    day_of_week IN ('Sat', 'Sun') AS is_weekend
FROM (SELECT DATE '2025-01-01' + unnest(range(90))::INTEGER AS full_date)
