SELECT
    unnest(coalesce(now, was)),
    CASE
        WHEN was IS NULL THEN 'insert'
        WHEN now IS NULL THEN 'delete'
        WHEN was IS DISTINCT FROM now THEN 'update'
        ELSE 'keep'
    END AS merge_action
FROM (SELECT prior_customers AS was FROM prior_customers)
FULL JOIN (SELECT customers AS now FROM customers) ON was.customer_id IS NOT DISTINCT FROM now.customer_id
