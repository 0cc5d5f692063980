SELECT
    message.changed_at::DATE AS change_date,
    count(*) AS deliveries,
    count(DISTINCT feed_id) AS messages,
    count(DISTINCT feed_id) FILTER (received_at - message.changed_at > INTERVAL 1 HOUR) AS late,
    count(DISTINCT feed_id) FILTER (is_upsert IS NULL) AS unusable,
    count(DISTINCT feed_id) FILTER (NOT is_upsert) AS deletes,
    count(DISTINCT feed_id) FILTER (is_upsert AND bad_header) AS bad_headers,
    count(DISTINCT feed_id) FILTER (is_upsert AND (no_items OR bad_item)) AS bad_items
FROM order_feed AS message LEFT JOIN usable USING (feed_id)
GROUP BY ALL
