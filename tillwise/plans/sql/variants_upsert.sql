SELECT product_id, title AS product_title, product_status, product_type, vendor,
       if(tags IS NULL, NULL, coalesce(array_to_string(tags, ', '), '')) AS tags,
       $utc(created_at) AS created_at, $utc(updated_at) AS updated_at, $utc(published_at) AS published_at,
       v.variant_id, v.title AS variant_title, v.sku, v.barcode, $money(v.price) AS price,
       $money(v.compare_at_price) AS compare_at_price, $money(v.unit_cost.amount) AS cost_amount,
       v.unit_cost.currency_code AS cost_currency, v.inventory_quantity, variant_pos::INT AS variant_pos
FROM (SELECT * EXCLUDE (variants), unnest(variants) AS v, unnest(range(len(variants))) AS variant_pos
      FROM current_products)
