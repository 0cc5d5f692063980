SELECT
    week_start,
    count(*) AS order_rows,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(order_total)::DECIMAL(28, 2) AS header_total,
    coalesce(sum(len(items)), 0)::BIGINT AS lines,
    sum(own_total)::DECIMAL(30, 2) AS line_total
FROM typed
GROUP BY ALL
