-- The customer dimension after the upsert, without its keys.
WITH differing AS (FROM next_customer_members EXCEPT FROM customer_members)
SELECT
    *,
    if(customer_id IN (SELECT customer_id FROM customer_members), 'UPDATED', 'INSERTED')
        AS merge_action
FROM differing
UNION ALL
SELECT *, 'UNCHANGED' FROM customer_members ANTI JOIN differing USING (customer_id)
