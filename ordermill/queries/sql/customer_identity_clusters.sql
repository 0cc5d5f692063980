WITH RECURSIVE uses AS (
    SELECT *
    FROM (
        SELECT DISTINCT customer_id, unnest(['phone ' || customer_phone, 'email ' || customer_email]) AS contact
        FROM typed
        WHERE customer_id IS NOT NULL
    )
    QUALIFY count(contact) OVER (PARTITION BY contact) BETWEEN 2 AND 20
),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM typed WHERE customer_id IS NOT NULL
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN uses USING (customer_id) JOIN uses AS other USING (contact)
    WHERE other.customer_id > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
