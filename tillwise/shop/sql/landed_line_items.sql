WITH items AS (
    SELECT *, edge ->> '$.node.quantity' AS stated, try_cast(stated AS DOUBLE) AS packs
    FROM (SELECT page_id, edge_pos, unnest(range(line_count)) AS line_pos, unnest(lines) AS edge FROM landed_orders)
)
SELECT page_id, edge_pos, line_pos::INT AS line_pos, edge ->> '$.node.sku' AS sku, edge ->> '$.node.title' AS title,
       try_cast(round_even(packs, 0) AS BIGINT) AS quantity,
       if(stated IS NULL, NULL, try_cast(round_even(coalesce(packs, 1) * $pack(sku)::DOUBLE, 0) AS BIGINT))
           AS total_quantity,
       $money(edge ->> '$.node.originalUnitPriceSet.shopMoney.amount') AS line_item_amount,
       edge ->> '$.node.originalUnitPriceSet.shopMoney.currencyCode' AS line_item_currency_code
FROM items
