SELECT
    week_start, product_id, revenue, is_top_seller, accepted_revenue,
    coalesce(orders, 0) AS accepted_orders,
    ((accepted_revenue = max(accepted_revenue) OVER (PARTITION BY week_start)) IS TRUE)::INTEGER AS accepted_top_seller
FROM weekly
LEFT JOIN (
    SELECT week_start, product_id, sum(line_revenue)::DECIMAL(30, 2) AS accepted_revenue, count(DISTINCT order_id) AS orders
    FROM lines
    WHERE to_json(raw) IN (SELECT to_json(raw) FROM screened WHERE NOT quarantined)
    GROUP BY ALL
) USING (week_start, product_id)
WHERE week_start IS NOT NULL
