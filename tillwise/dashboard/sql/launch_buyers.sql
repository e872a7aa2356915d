WITH placed AS (
    SELECT order_id, nullif($email(customer_email), '') AS buyer,
           row_number() OVER (PARTITION BY buyer ORDER BY created_at, order_id) = 1 AS is_first
    FROM current_orders
    WHERE created_at IS NOT NULL AND cancelled_at IS NULL
), baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, buyer) AS own_orders
    FROM (SELECT DISTINCT product_id, order_id FROM new_product_sales)
    JOIN placed USING (order_id)
)
SELECT product_id, count(*) AS order_count, count(*) - count(buyer) AS anonymous_orders,
       count(DISTINCT buyer) AS buyers,
       count(DISTINCT buyer) FILTER (own_orders > 1) AS repeat_buyers,
       count(DISTINCT buyer) FILTER (is_first) AS acquired_buyers, repeat_buyers / nullif(buyers, 0) AS repeat_rate
FROM baskets
GROUP BY product_id
