SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-06-30' - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        sum(order_total)::DECIMAL(28, 2) AS monetary
    FROM typed
    WHERE customer_id IS NOT NULL AND order_date < DATE '2025-06-30' AND order_total >= 0
    GROUP BY customer_id
)
