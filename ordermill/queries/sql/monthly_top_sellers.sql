SELECT month_start, measure, product_id, best
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        product_id,
        sum(line_revenue)::DECIMAL(30, 2) AS revenue,
        sum(quantity)::DECIMAL(30, 2) AS units,
        count(DISTINCT order_id)::DECIMAL(30, 2) AS orders
    FROM lines
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
) UNPIVOT (best FOR measure IN (revenue, units, orders))
QUALIFY best = max(best) OVER (PARTITION BY month_start, measure)
