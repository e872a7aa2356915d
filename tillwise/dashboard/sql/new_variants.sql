SELECT *, count(*) OVER (PARTITION BY sku) AS listings
FROM variants_upsert
WHERE year(published_at) = 2025 AND product_title IS NOT NULL
