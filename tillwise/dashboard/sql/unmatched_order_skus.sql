SELECT sku,
       CASE WHEN coalesce(sku, '') = '' THEN 'blank'
            WHEN sku IN (SELECT sku FROM new_variants) THEN 'ambiguous'
            WHEN sku IN (SELECT sku FROM variants_upsert) THEN 'not_new'
            WHEN lower(trim(sku, ' ')) IN (SELECT lower(trim(sku, ' ')) FROM variants_upsert) THEN 'near_match'
            ELSE 'unknown' END AS reason,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, $total(quantity)::BIGINT AS packs
FROM line_net_revenue
ANTI JOIN new_product_sales USING (order_id, line_pos)
GROUP BY sku
