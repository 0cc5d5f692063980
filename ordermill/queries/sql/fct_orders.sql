SELECT order_id, customer_id, order_date, order_total FROM typed
