SELECT
    order_id, line_number, order_item_id, customer_id, order_date,
    product_id, product_name, quantity, unit_price, line_revenue
FROM lines
