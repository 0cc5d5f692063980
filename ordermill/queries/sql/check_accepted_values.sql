SELECT *, count(*) AS n
FROM (
    SELECT 'order_feed' AS relation, 'change_type' AS column_name, change_type AS bad_value
    FROM order_feed WHERE change_type NOT IN ('upsert', 'delete')
    UNION ALL
    SELECT 'agg_weekly_product', 'is_top_seller', is_top_seller::VARCHAR FROM weekly WHERE is_top_seller NOT IN (0, 1)
)
GROUP BY ALL
