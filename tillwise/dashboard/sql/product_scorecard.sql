SELECT product_id, variant_pos, currency, v.sku, product_title, variant_title, $total(net) AS net_revenue,
       $total(cost) AS cogs, count(order_id) - count(cost) AS lines_without_cost, net_revenue - cogs AS gross_margin,
       100 * gross_margin / nullif(net_revenue, 0) AS gross_margin_pct, $total(units)::BIGINT AS quantity_sold,
       inventory_quantity
FROM new_variants v
LEFT JOIN new_product_sales USING (product_id, variant_pos)
WHERE product_status = 'ACTIVE'
GROUP BY product_id, variant_pos, currency, v.sku, product_title, variant_title, inventory_quantity
