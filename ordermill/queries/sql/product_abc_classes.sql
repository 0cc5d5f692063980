SELECT
    product_id,
    product_name,
    revenue,
    row_number() OVER ranking AS place,
    (sum(revenue) OVER ranking)::DECIMAL(30, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id, product_name, sum(revenue)::DECIMAL(30, 2) AS revenue FROM weekly GROUP BY ALL)
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
