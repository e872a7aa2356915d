SELECT page_id, edge_pos, discount_pos::INT AS discount_pos, edge ->> '$.node.code' AS discount_code,
       $money(edge ->> '$.node.value.amount') AS discount_amount,
       edge ->> '$.node.value.currencyCode' AS discount_currency_code,
       try_cast(edge ->> '$.node.value.percentage' AS DOUBLE) AS discount_pct_exact,
       try_cast(round_even(discount_pct_exact, 0) AS BIGINT) AS discount_percentage
FROM (SELECT page_id, edge_pos, unnest(range(discount_count)) AS discount_pos, unnest(discounts) AS edge
      FROM landed_orders)
