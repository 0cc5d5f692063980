SELECT
    order_id,
    feed_id,
    NOT is_upsert AS is_deleted,
    if(is_upsert, customer_id, NULL) AS customer_id,
    if(is_upsert, order_date, NULL) AS order_date,
    if(is_upsert, order_total, NULL) AS order_total,
    versions
FROM winners JOIN (SELECT order_id, count(*) AS versions FROM usable GROUP BY ALL) USING (order_id)
