SELECT ['type_vendor', 'type', 'vendor', 'total'][grouping(product_type, vendor) + 1] AS scope,
       currency, product_type, vendor, count(DISTINCT order_id) AS order_count, sum(net) AS net_revenue,
       $total(cost) AS cogs, net_revenue - cogs AS gross_margin,
       100 * gross_margin / nullif(net_revenue, 0) AS gross_margin_pct
FROM new_product_sales
GROUP BY currency, CUBE (product_type, vendor)
