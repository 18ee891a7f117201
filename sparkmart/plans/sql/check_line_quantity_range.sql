SELECT order_id, line_number, quantity FROM raw_order_lines WHERE quantity < 1 OR quantity > 100
