SELECT order_id, line_pos, line.created_at, sku, product_id, variant_pos, variant_id, product_type, vendor, currency,
       quantity, units, gross, net, if(cost_currency = currency, quantity * cost_amount, NULL)::DECIMAL(38, 4) AS cost,
       (line.created_at::DATE - published_at::DATE)::INT AS launch_day
FROM line_net_revenue line
JOIN new_variants USING (sku)
WHERE listings = 1
