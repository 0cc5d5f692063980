WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM typed
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(order_total)::DECIMAL(28, 2) AS header_total
FROM dated NATURAL JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
GROUP BY cohort_month, months_since, cohort_size
