SELECT * EXCLUDE (discounts, line_items) FROM current_orders
