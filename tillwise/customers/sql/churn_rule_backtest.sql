WITH later AS (
    SELECT email, sum(amount) AS spent
    FROM purchases_clean
    WHERE purchased_at >= '2025-07-01' AND purchased_at < '2026-01-01'
    GROUP BY email
)
SELECT rfm_segment, churn_flag, count(*) AS customers, count(spent) AS returned, returned / customers AS return_rate,
       avg(clv) AS mean_clv, $total(spent) AS later_revenue, later_revenue::DOUBLE / customers AS mean_later_revenue
FROM customers_by_cutoff
LEFT JOIN later USING (email)
WHERE cutoff = '2025-07-01'
GROUP BY rfm_segment, churn_flag
