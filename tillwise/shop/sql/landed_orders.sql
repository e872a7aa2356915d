SELECT page_id, edge_pos, node ->> 'id' AS order_id, node ->> 'name' AS order_name,
       $utc(node ->> 'createdAt') AS created_at, $utc(node ->> 'cancelledAt') AS cancelled_at,
       if(json_type(node, '$.tags') = 'ARRAY', coalesce(array_to_string(node ->> '$.tags[*]', ''), ''), NULL) AS tags,
       $money(node ->> '$.totalPriceSet.shopMoney.amount') AS total_amount,
       node ->> '$.totalPriceSet.shopMoney.currencyCode' AS total_currency_code,
       node ->> '$.customer.email' AS customer_email,
       json_extract(node, '$.discountApplications.edges[*]') AS discounts,
       json_extract(node, '$.lineItems.edges[*]') AS lines,
       coalesce(len(discounts), 0)::INT AS discount_count, coalesce(len(lines), 0)::INT AS line_count, fetched_at
FROM page_nodes
WHERE entity = 'orders'
