SELECT
    count(*) AS orders,
    count(DISTINCT raw.order_id) AS distinct_orders,
    count(DISTINCT raw.customer_id) AS customers,
    (SELECT count(DISTINCT code) FROM lines) AS products,
    min(order_date) AS date_min,
    max(order_date) AS date_max,
    (SELECT count(*) FROM lines) AS line_items,
    (SELECT count(DISTINCT week_start) FROM lines WHERE code IS NOT NULL) AS monday_weeks,
    (SELECT count(DISTINCT week_start || code) FROM lines) AS week_product_rows,
    (SELECT count(*) FROM (SELECT week_start FROM raw_leaders GROUP BY ALL HAVING count(*) > 1)) AS tied_weeks,
    count(*) FILTER ((order_total = own_total) IS NOT TRUE) AS exact_total_mismatches,
    count(*) FILTER (list_unique(codes) < list_count(codes)) AS duplicate_product_orders,
    count(*) - count(customer_email) AS invalid_emails,
    count(*) - count(customer_phone) AS phone_sentinels
FROM (SELECT *, list_transform(items, lambda line: line.code) AS codes FROM typed)
