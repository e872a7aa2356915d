SELECT currency, sum(net) AS net_revenue, $total(cost) AS cogs, count(*) - count(cost) AS lines_without_cost,
       net_revenue - cogs AS gross_margin, 100 * gross_margin / nullif(net_revenue, 0) AS gross_margin_pct,
       $total(units)::BIGINT AS quantity_sold
FROM new_product_sales
GROUP BY currency
