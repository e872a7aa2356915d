SELECT line.currency, $month(line.created_at) AS order_month, count(DISTINCT line.order_id) AS order_count,
       sum(line.net) AS net_revenue, count(DISTINCT launch.order_id) AS new_order_count,
       $total(launch.net) AS new_net_revenue,
       $total(if(launch_day BETWEEN 0 AND 89, launch.net, 0)) AS first_90_days_revenue,
       new_net_revenue / nullif(net_revenue, 0) AS new_revenue_share
FROM line_net_revenue line
LEFT JOIN new_product_sales launch ON line.order_id = launch.order_id AND line.line_pos = launch.line_pos
GROUP BY line.currency, order_month
