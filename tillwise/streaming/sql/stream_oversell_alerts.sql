SELECT DISTINCT order_id, created_at, item.sku, seen_at
FROM (SELECT order_id, $utc(created_at) AS created_at, unnest(line_items) AS item FROM order_docs)
JOIN (SELECT fetched_at AS seen_at, unnest(variants) AS v FROM product_docs) ON item.sku = v.sku
WHERE v.sku <> '' AND v.inventory_quantity <= 0 AND created_at >= seen_at AND created_at < seen_at + INTERVAL 7 DAYS
