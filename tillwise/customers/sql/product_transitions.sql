SELECT coalesce(a.product_type, '') AS from_type, coalesce(b.product_type, '') AS to_type, count(*) AS transitions,
       count(DISTINCT a.email) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS from_share,
       avg(epoch(b.purchased_at - a.purchased_at)) / 86400 AS mean_days
FROM purchases_trimmed a
JOIN purchases_trimmed b ON a.email = b.email AND a.purchase_no + 1 = b.purchase_no
GROUP BY from_type, to_type
