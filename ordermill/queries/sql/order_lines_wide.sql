SELECT
    order_item_id, order_date, week_start, customer_id, customer_name, customer_email,
    product_id, products.product_name, quantity, line_revenue, coalesce(is_top_seller, 0) AS is_top_seller
FROM lines
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN weekly USING (week_start, product_id)
