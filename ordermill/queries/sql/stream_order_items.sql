SELECT
    raw.feed_id, order_item_id, order_id, line_number, customer_id, order_date,
    product_id, quantity, unit_price, line_revenue
FROM feed_lines
WHERE raw.change_type = 'upsert' AND order_id IS NOT NULL
