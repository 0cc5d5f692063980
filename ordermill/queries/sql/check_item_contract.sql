SELECT order_id, line_number FROM lines WHERE NOT is_sound
