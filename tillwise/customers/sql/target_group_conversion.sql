WITH conversions AS (
    SELECT email, min(purchase_no) AS purchase_no, min(purchased_at) AS converted_at
    FROM purchases_trimmed
    WHERE product_group IN ('Akademie1990', 'AKADEMIE', 'Akademie 3750')
    GROUP BY email
)
SELECT first_product, count(*) AS customers, count(purchase_no) AS converted, converted / customers AS conversion_rate,
       count(*) FILTER (purchase_no = 1) AS converted_at_once, avg(purchase_no - 1) AS mean_purchases_before,
       quantile_cont($days(converted_at - first_purchase_date), 0.5) AS median_days
FROM customer_journey
LEFT JOIN conversions USING (email)
GROUP BY first_product
