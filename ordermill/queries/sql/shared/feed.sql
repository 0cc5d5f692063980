-- The feed's usable messages, each order's winner, and the raw rows that are left once the winners are applied.
usable AS (
    SELECT raw.feed_id, raw.changed_at, raw.change_type = 'upsert' AS is_upsert, *
    FROM feed_typed
    WHERE raw.change_type IN ('upsert', 'delete') AND order_id IS NOT NULL
),
winners AS (SELECT DISTINCT ON (order_id) * FROM usable ORDER BY changed_at DESC, feed_id DESC),
surviving_rows AS (
    SELECT unnest(raw) FROM typed ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT unnest(raw) FROM winners WHERE is_upsert
)
