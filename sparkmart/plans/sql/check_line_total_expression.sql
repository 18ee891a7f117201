SELECT order_id, line_number, line_total_cents FROM raw_order_lines
WHERE line_total_cents <> quantity * unit_price_cents
