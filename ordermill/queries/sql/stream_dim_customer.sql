SELECT DISTINCT ON (customer_id) customer_id, customer_name, customer_phone, customer_email, feed_id
FROM (SELECT * EXCLUDE (raw) FROM typed UNION ALL BY NAME SELECT * EXCLUDE (raw) FROM usable WHERE is_upsert)
WHERE customer_id IS NOT NULL
ORDER BY
    order_date DESC, order_id DESC, changed_at DESC, feed_id DESC,
    customer_name DESC, customer_phone DESC, customer_email DESC
