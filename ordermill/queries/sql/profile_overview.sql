SELECT
    count(*) AS source_rows,
    count(DISTINCT raw.order_id) AS orders,
    count(DISTINCT raw.customer_id) AS customers,
    min(order_date) AS first_order,
    max(order_date) AS last_order
FROM typed
