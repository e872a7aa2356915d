SELECT page_id, edge_pos, order_id, created_at, cancelled_at, customer_email, discount_pos, discount_code,
       discount_amount, discount_currency_code, discount_percentage, line_pos, sku, title, quantity, total_quantity,
       line_item_amount, line_item_currency_code, in_catalog, product_title, product_type, product_cost_amount
FROM flat_order_lines
