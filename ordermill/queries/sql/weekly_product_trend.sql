WITH dated AS (SELECT week_start, product_id, coalesce(revenue, 0) AS revenue FROM weekly WHERE week_start IS NOT NULL)
SELECT
    now.week_start,
    product_id,
    now.revenue,
    sum(if(now.week_start - was.week_start = 7, was.revenue, 0))::DECIMAL(30, 2) AS previous_revenue,
    sum(if(now.week_start - was.week_start = 364, was.revenue, 0))::DECIMAL(30, 2) AS year_ago_revenue,
    sum(if(now.week_start - was.week_start BETWEEN 0 AND 21, was.revenue, 0))::DECIMAL(30, 2) AS revenue_4_weeks,
    now.revenue::DOUBLE / nullif(sum(now.revenue) OVER (PARTITION BY now.week_start), 0) AS week_share
FROM dated AS now JOIN dated AS was USING (product_id)
GROUP BY now.week_start, product_id, now.revenue
