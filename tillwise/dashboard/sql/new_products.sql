SELECT DISTINCT product_id, product_type, published_at FROM new_variants
