SELECT contact_kind, contact, count(*) AS estimate
FROM (SELECT customer_phone AS phone, customer_email AS email FROM typed)
    UNPIVOT (contact FOR contact_kind IN (phone, email))
GROUP BY ALL
HAVING estimate * 200 >= (SELECT count(*) FROM raw_orders)
