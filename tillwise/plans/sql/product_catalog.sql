SELECT * EXCLUDE (page_id, edge_pos)
    REPLACE ($money(price) AS price, $money(compare_at_price) AS compare_at_price, $money(cost_amount) AS cost_amount)
FROM landed_variants
WHERE year(published_at) = 2025
