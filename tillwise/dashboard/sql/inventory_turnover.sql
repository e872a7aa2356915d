WITH days AS (
    SELECT product_id, variant_pos, variant_id,
           published_at::DATE + unnest(range(DATE '2026-01-01' - published_at::DATE))::INT AS day
    FROM new_variants
), known AS (
    SELECT days.product_id, variant_pos, day, greatest(stock, 0) AS stock
    FROM days
    ASOF JOIN (SELECT * FROM variant_readings WHERE stock IS NOT NULL) seen
        ON seen.product_id = days.product_id AND seen.variant_id = days.variant_id AND fetched_at < (day + 1)::TIMESTAMP
), held AS (
    SELECT product_id, variant_pos, count(*) AS days, count(*) FILTER (stock > 0) AS stocked, avg(stock) AS mean_stock
    FROM known
    GROUP BY product_id, variant_pos
), sold AS (
    SELECT product_id, variant_pos, sum(quantity) AS packs, sum(net - cost) AS margin
    FROM (SELECT *, created_at::DATE AS day FROM new_product_sales)
    JOIN known USING (product_id, variant_pos, day)
    GROUP BY product_id, variant_pos
)
SELECT product_id, variant_pos, sku, coalesce(days, 0)::INT AS known_days, coalesce(stocked, 0)::INT AS in_stock_days,
       mean_stock, coalesce(packs, 0)::BIGINT AS packs_sold, coalesce(margin, 0) AS gross_margin,
       if(mean_stock > 0, 365 * packs_sold / (mean_stock * known_days), NULL) AS annual_turns,
       if(mean_stock * cost_amount > 0, gross_margin / (mean_stock * cost_amount), NULL) AS return_on_stock
FROM new_variants
LEFT JOIN held USING (product_id, variant_pos)
LEFT JOIN sold USING (product_id, variant_pos)
