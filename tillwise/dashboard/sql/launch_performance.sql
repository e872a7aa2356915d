SELECT product_id, currency,
       $total(if(launch_day BETWEEN 0 AND 29, net, 0)) AS net_revenue_30,
       $total(if(launch_day BETWEEN 0 AND 59, net, 0)) AS net_revenue_60,
       $total(if(launch_day BETWEEN 0 AND 89, net, 0)) AS net_revenue_90,
       net_revenue_30 - $total(if(launch_day BETWEEN 0 AND 29, cost, 0)) AS gross_margin_30,
       net_revenue_60 - $total(if(launch_day BETWEEN 0 AND 59, cost, 0)) AS gross_margin_60,
       net_revenue_90 - $total(if(launch_day BETWEEN 0 AND 89, cost, 0)) AS gross_margin_90,
       $total(if(launch_day BETWEEN 0 AND 29, units, 0))::BIGINT AS quantity_30,
       $total(if(launch_day BETWEEN 0 AND 59, units, 0))::BIGINT AS quantity_60,
       $total(if(launch_day BETWEEN 0 AND 89, units, 0))::BIGINT AS quantity_90
FROM new_product_sales
GROUP BY product_id, currency
