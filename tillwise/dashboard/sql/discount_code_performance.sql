WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS code_count
    FROM (SELECT DISTINCT order_id, lower(unnest(discounts).code) AS discount_code FROM current_orders)
    WHERE discount_code IS NOT NULL
)
SELECT discount_code, currency, count(*) AS order_count, count(cancelled_at) AS cancelled_orders,
       count(*) FILTER (code_count > 1) AS stacked_orders, count(DISTINCT nullif($email(customer_email), '')) AS buyers,
       $total(if(cancelled_at IS NULL, total_amount, 0)) AS turnover
FROM current_orders
JOIN codes USING (order_id)
WHERE created_at >= '2025-01-01'
GROUP BY ALL
