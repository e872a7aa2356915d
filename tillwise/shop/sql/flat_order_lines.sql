SELECT * REPLACE (in_catalog IS NOT NULL AS in_catalog)
FROM order_pages_load
LEFT JOIN landed_discounts USING (page_id, edge_pos)
LEFT JOIN landed_line_items USING (page_id, edge_pos)
LEFT JOIN (SELECT sku, true AS in_catalog, product_title, product_type, created_at AS product_created_at,
                  published_at AS product_published_at, variant_title AS product_variant_title, price AS product_price,
                  cost_amount AS product_cost_amount, inventory_quantity AS product_inventory_quantity
           FROM product_catalog) USING (sku)
WHERE created_at >= '2025-01-01'
