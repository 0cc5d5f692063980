SELECT order_id, customer_id, order_date, order_total, raw.feed_id FROM live_typed
