SELECT
    week_start,
    max(revenue) AS top_revenue,
    count(*) FILTER (is_top_seller = 1) AS leaders,
    min(product_id) FILTER (is_top_seller = 1) AS first_leader,
    max(revenue) FILTER (is_top_seller = 0) AS next_revenue,
    top_revenue - next_revenue AS margin
FROM weekly
WHERE week_start IS NOT NULL AND revenue IS NOT NULL
GROUP BY week_start
