SELECT 'product_catalog' AS table_name, 'all' AS order_month, count(*) AS row_count, count(DISTINCT sku) AS sku_count,
       $total(inventory_quantity)::BIGINT AS quantity_sum, $total(price) AS amount_sum
FROM product_catalog
UNION ALL
SELECT 'order_lines', strftime(created_at, '%Y-%m'), count(*), count(DISTINCT sku), $total(total_quantity)::BIGINT,
       $total(line_item_amount)
FROM order_lines
GROUP BY ALL
