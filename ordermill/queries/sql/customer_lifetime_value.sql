WITH headers AS (
    SELECT
        customer_id,
        count(DISTINCT order_id) AS orders,
        min(order_date) AS first_order,
        max(order_date) AS last_order,
        sum(order_total)::DECIMAL(28, 2) AS header_total,
        sum(own_total)::DECIMAL(30, 2) AS line_total
    FROM typed
    GROUP BY ALL
),
bought AS (
    SELECT
        customer_id,
        count(*) AS codes,
        first(product_id ORDER BY revenue DESC, product_id) FILTER (revenue IS NOT NULL) AS top_product_id
    FROM (SELECT customer_id, product_id, sum(line_revenue) AS revenue FROM lines GROUP BY ALL)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, customer_name, headers.* EXCLUDE (customer_id), coalesce(codes, 0) AS products, top_product_id
FROM customers JOIN headers USING (customer_id) LEFT JOIN bought USING (customer_id)
