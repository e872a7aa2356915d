SELECT order_id, order_name, created_at, cancelled_at, tags, total_amount, total_currency_code, discount_code,
       discount_amount, discount_currency_code, discount_percentage, sku, title, quantity, line_item_amount,
       line_item_currency_code, customer_email, total_quantity, product_title, product_type, product_created_at,
       product_published_at, product_variant_title, product_price, product_cost_amount, product_inventory_quantity,
       discount_pos, line_pos, discount_pct_exact
FROM flat_order_lines
WHERE product_title IS NOT NULL
