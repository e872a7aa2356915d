SELECT product_type, vendor, cost_currency, count(DISTINCT product_id) AS products, count(*) AS variants,
       $total(stock)::BIGINT AS inventory_quantity, count(*) FILTER (stock <= 0) AS out_of_stock,
       count(*) - count(stock) AS unknown_stock, $total(greatest(stock, 0) * cost_amount) AS stock_value
FROM (SELECT * RENAME (inventory_quantity AS stock) FROM new_variants)
GROUP BY ALL
