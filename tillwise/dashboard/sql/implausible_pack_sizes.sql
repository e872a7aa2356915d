SELECT product_id, sku, count(*) AS line_count, $total(quantity)::BIGINT AS packs_sold,
       $total(units)::BIGINT AS counted_units, try_cast($pack(sku) AS BIGINT) AS pack_size
FROM new_product_sales
GROUP BY product_id, sku
HAVING pack_size IS NULL OR pack_size NOT BETWEEN 1 AND 100
