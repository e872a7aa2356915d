WITH shop AS (
    SELECT $email(customer_email) AS email, count(*) AS orders, max(created_at) AS last_shop_order
    FROM current_orders
    WHERE created_at IS NOT NULL AND cancelled_at IS NULL
    GROUP BY ALL
)
SELECT email, CASE WHEN orders IS NULL THEN 'crm' WHEN recency IS NULL THEN 'shop' ELSE 'both' END AS channel,
       rfm_segment, churn_flag, last_purchase_date AS last_crm_purchase, coalesce(orders, 0) AS shop_orders,
       last_shop_order,
       coalesce(churn_flag = 1
                AND last_shop_order > (SELECT max(purchased_at) FROM purchases_trimmed) - INTERVAL 90 DAYS,
                false) AS still_buying
FROM assessed_customers
FULL JOIN shop USING (email)
WHERE email <> ''
