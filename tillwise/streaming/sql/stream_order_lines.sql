SELECT page_id, edge_pos, order_id, created_at, discount_pos, discount_code, line_pos, sku, quantity, total_quantity,
       line_item_amount, product_title, product_cost_amount
FROM flat_order_lines
WHERE product_title IS NOT NULL
