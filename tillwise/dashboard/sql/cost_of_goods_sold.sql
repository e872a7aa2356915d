SELECT vendor, currency, $month(created_at) AS order_month, $total(cost) AS cogs, count(*) AS line_count,
       count(*) - count(cost) AS lines_without_cost, $total(if(cost IS NULL, net, 0)) AS revenue_without_cost
FROM new_product_sales
GROUP BY ALL
