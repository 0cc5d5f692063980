SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT relation, 'not_null' AS check_name, column_name, count(*) FILTER (is_null) AS failures
    FROM required_values GROUP BY ALL
    UNION ALL
    SELECT relation, 'unique', column_name, count(*) FILTER (n > 1) FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT 'fct_orders', 'relationships', 'customer_id', count(customer_id)
    FROM typed ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'relationships', 'customer_id', count(customer_id)
    FROM lines ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'relationships', 'order_id', count(order_id) FROM lines ANTI JOIN typed USING (order_id)
    UNION ALL
    SELECT 'fct_order_items', 'relationships', 'product_id', count(product_id)
    FROM lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'agg_weekly_product', 'relationships', 'product_id', count(product_id)
    FROM weekly ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'agg_weekly_product', 'accepted_values', 'is_top_seller', count(DISTINCT is_top_seller)
    FROM weekly WHERE is_top_seller NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_orders', 'raw_contract', '*', count(*) FROM typed WHERE bad_header
    UNION ALL
    SELECT 'raw_orders', 'source_counts', '*',
        (count(*) = 0)::BIGINT
        + (count(*) <> (SELECT count(*) FROM raw_orders))::BIGINT
        + (coalesce(sum(len(items)), 0) <> (SELECT count(*) FROM lines))::BIGINT
    FROM typed
    UNION ALL
    SELECT 'stg_orders', 'items_are_arrays', '*', count(*) FROM typed WHERE no_items
    UNION ALL
    SELECT 'stg_orders', 'item_contract', '*', count(*) FROM lines WHERE NOT is_sound
    UNION ALL
    SELECT 'fct_order_items', 'order_item_grain', '*', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM lines GROUP BY order_id, line_number)
    UNION ALL
    SELECT 'fct_orders', 'order_totals', '*', count(*) FROM unreconciled
    UNION ALL
    SELECT 'agg_weekly_product', 'weekly_grain', '*', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM weekly GROUP BY week_start, product_id)
    UNION ALL
    SELECT 'agg_weekly_product', 'weekly_results', '*', count(*)
    FROM recomputed_weekly AS e FULL JOIN weekly AS w USING (week_start, product_id)
    WHERE [e.units_sold, e.order_count, e.revenue, e.is_top_seller]
        IS DISTINCT FROM [w.units_sold, w.order_count, w.revenue, w.is_top_seller]
)
