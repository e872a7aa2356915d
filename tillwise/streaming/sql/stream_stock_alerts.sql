SELECT product_id, variant_pos, sku, inventory_quantity, if(inventory_quantity <= 0, 'out', 'low') AS severity, seen_at
FROM variants_upsert
JOIN (SELECT product_id, fetched_at AS seen_at FROM current_products) USING (product_id)
WHERE year(published_at) = 2025 AND product_status = 'ACTIVE' AND inventory_quantity <= 10
