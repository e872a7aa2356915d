SELECT rfm_segment, payment_status, count(DISTINCT email) AS customers, count(*) AS purchases, sum(amount) AS revenue,
       revenue::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY rfm_segment), 0)::DOUBLE AS revenue_share
FROM purchases_trimmed
JOIN assessed_customers USING (email)
GROUP BY rfm_segment, payment_status
