SELECT
    week_start,
    product_id,
    CASE WHEN w.order_count IS NULL THEN 'missing' WHEN e.order_count IS NULL THEN 'unexpected' ELSE 'differs' END
        AS problem
FROM recomputed_weekly AS e FULL JOIN prior_weekly AS w USING (week_start, product_id)
WHERE [e.units_sold, e.order_count, e.revenue, e.is_top_seller]
    IS DISTINCT FROM [w.units_sold, w.order_count, w.revenue, w.is_top_seller]
