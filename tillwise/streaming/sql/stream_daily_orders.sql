SELECT created_at::DATE AS order_date, currency, count(*) AS order_count, count(cancelled_at) AS cancelled_orders,
       $total(if(cancelled_at IS NULL, total_amount, 0)) AS turnover,
       $total(if(cancelled_at IS NULL, 0, total_amount)) AS cancelled_amount
FROM current_orders
WHERE created_at >= '2025-01-01'
GROUP BY ALL
