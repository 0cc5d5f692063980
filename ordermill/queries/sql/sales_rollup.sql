SELECT
    grain,
    CASE
        WHEN grain LIKE 'year%' THEN date_trunc('year', order_date)
        WHEN grain LIKE 'month%' THEN date_trunc('month', order_date)
    END::DATE AS period_start,
    if(grain LIKE '%product', line.product_id, NULL) AS product_id,
    count(*) AS lines,
    sum(quantity)::DECIMAL(28, 0) AS units_sold,
    sum(line_revenue)::DECIMAL(30, 2) AS revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, unnest(['all', 'year', 'month', 'product', 'year_product', 'month_product']) AS grain
    FROM lines
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
) AS line
GROUP BY ALL
