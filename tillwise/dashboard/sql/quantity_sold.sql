SELECT product_id, date_trunc('week', created_at)::DATE AS week_start, count(DISTINCT order_id) AS order_count,
       $total(quantity)::BIGINT AS packs_sold, $total(units)::BIGINT AS quantity_sold,
       $total(if(units > quantity, units, 0))::BIGINT AS multipack_units
FROM new_product_sales
GROUP BY ALL
