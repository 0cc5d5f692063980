SELECT *, prior_leaders <> leaders AS leader_changed
FROM (
    SELECT
        week_start,
        count(*) FILTER (was.order_count + now.order_count IS NULL OR was.revenue IS DISTINCT FROM now.revenue)
            AS changed_products,
        coalesce(sum(was.revenue), 0)::DECIMAL(30, 2) AS prior_revenue,
        coalesce(sum(now.revenue), 0)::DECIMAL(30, 2) AS revenue,
        coalesce(string_agg(product_id, '|' ORDER BY product_id) FILTER (was.is_top_seller = 1), '') AS prior_leaders,
        coalesce(string_agg(product_id, '|' ORDER BY product_id) FILTER (now.is_top_seller = 1), '') AS leaders
    FROM prior_weekly AS was FULL JOIN weekly AS now USING (week_start, product_id)
    WHERE week_start IN (SELECT week_start FROM prior_weekly)
    GROUP BY ALL
)
WHERE changed_products > 0
