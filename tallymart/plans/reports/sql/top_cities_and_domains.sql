SELECT
    ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, ranked_value NULLS LAST))
        ::INTEGER AS place,
    ranked_value,
    count(*) AS customer_count
FROM (
    SELECT 'CITY' AS ranking, city AS ranked_value FROM raw_customers
    UNION ALL
    SELECT 'EMAIL_DOMAIN', regexp_extract(email, '@([^@]*)', 1) FROM raw_customers
)
GROUP BY ranking, ranked_value
QUALIFY place <= if(ranking = 'CITY', 15, 10)
