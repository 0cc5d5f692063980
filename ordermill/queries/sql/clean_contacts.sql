SELECT raw.order_id, customer_phone, customer_email FROM typed
