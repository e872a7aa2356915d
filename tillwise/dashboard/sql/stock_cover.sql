WITH sold AS (
    SELECT product_id, variant_pos, v.sku, inventory_quantity, $total(quantity)::BIGINT AS packs_total,
           $total(if(sale.created_at::DATE BETWEEN '2025-12-02' AND '2025-12-31', quantity, 0))::BIGINT AS packs_30,
           if(inventory_quantity < 0, 0, inventory_quantity) AS stock
    FROM new_variants v
    LEFT JOIN new_product_sales sale USING (product_id, variant_pos)
    GROUP BY ALL
)
SELECT * EXCLUDE (stock), if(packs_30 > 0, 30 * stock / packs_30, NULL) AS days_of_cover,
       if(packs_total + stock > 0, packs_total / (packs_total + stock), NULL) AS sell_through
FROM sold
