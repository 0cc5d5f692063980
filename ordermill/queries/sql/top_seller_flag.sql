SELECT
    *,
    ((revenue = max(revenue) OVER week) IS TRUE)::INTEGER AS leads_revenue,
    ((units_sold = max(units_sold) OVER week) IS TRUE)::INTEGER AS leads_units,
    ((order_count = max(order_count) OVER week) IS TRUE)::INTEGER AS leads_orders
FROM sales
WHERE product_id IS NOT NULL
WINDOW week AS (PARTITION BY week_start)
