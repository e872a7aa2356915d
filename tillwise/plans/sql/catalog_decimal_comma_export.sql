SELECT product_id, product_title, variant_id, variant_title, sku, replace(price, '.', ',') AS price,
       replace(compare_at_price, '.', ',') AS compare_at_price, replace(cost_amount, '.', ',') AS cost_amount,
       cost_currency
FROM landed_variants
WHERE year(published_at) = 2025
