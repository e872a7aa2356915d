SELECT email, min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase, count(*) AS purchase_count,
       count(DISTINCT order_id) AS frequency, sum(amount) AS monetary, sum(amount)::DOUBLE / count(*) AS aov
FROM purchases_clean
GROUP BY email
