WITH wins AS (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY product_id ORDER BY week_start) IS DISTINCT FROM 7 AS begins
    FROM weekly
    WHERE is_top_seller = 1 AND week_start IS NOT NULL
)
SELECT product_id, first_week, max(week_start) AS last_week, count(*) AS weeks, sum(revenue)::DECIMAL(30, 2) AS revenue
FROM (
    SELECT *, max(week_start) FILTER (begins) OVER (PARTITION BY product_id ORDER BY week_start) AS first_week FROM wins
)
GROUP BY ALL
