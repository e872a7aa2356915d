SELECT page_id, edge_pos, node ->> 'id' AS product_id, node ->> 'title' AS product_title,
       node ->> 'status' AS product_status, node ->> 'productType' AS product_type, node ->> 'vendor' AS vendor,
       if(json_type(node, '$.tags') = 'ARRAY', coalesce(array_to_string(node ->> '$.tags[*]', ', '), ''), NULL) AS tags,
       $utc(node ->> 'createdAt') AS created_at, $utc(node ->> 'updatedAt') AS updated_at,
       $utc(node ->> 'publishedAt') AS published_at,
       edge ->> '$.node.id' AS variant_id, edge ->> '$.node.title' AS variant_title, edge ->> '$.node.sku' AS sku,
       edge ->> '$.node.barcode' AS barcode, edge ->> '$.node.price' AS price,
       edge ->> '$.node.compareAtPrice' AS compare_at_price,
       edge ->> '$.node.inventoryItem.unitCost.amount' AS cost_amount,
       edge ->> '$.node.inventoryItem.unitCost.currencyCode' AS cost_currency,
       try_cast(edge ->> '$.node.inventoryQuantity' AS BIGINT) AS inventory_quantity
FROM (SELECT *, unnest(json_extract(node, '$.variants.edges[*]')) AS edge FROM page_nodes WHERE entity = 'products')
