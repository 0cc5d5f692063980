SELECT order_id FROM typed WHERE no_items
