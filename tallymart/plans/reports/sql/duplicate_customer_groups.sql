-- Every id passes on the lowest id it has heard of, until none hears of a lower one.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email
    FROM (SELECT * FROM raw_customers UNION ALL SELECT * FROM raw_customers_next)
    WHERE customer_id IS NOT NULL AND regexp_matches(email, '(?s)@.*\.')
),
labelled (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM addresses
    UNION ALL
    SELECT customer_id, min(heard)
    FROM (SELECT email, min(group_id) AS heard FROM labelled NATURAL JOIN addresses GROUP BY email)
    NATURAL JOIN addresses
    NATURAL JOIN recurring.labelled
    WHERE heard < group_id
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM labelled
QUALIFY group_size > 1
