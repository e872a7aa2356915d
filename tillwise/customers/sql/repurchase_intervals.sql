WITH visits AS (
    SELECT email, purchased_at::DATE AS day, last(product_type ORDER BY purchase_no) AS product_type
    FROM purchases_trimmed
    GROUP BY email, day
), gaps AS (
    SELECT product_type, lead(day) OVER (PARTITION BY email ORDER BY day) - day AS gap FROM visits
)
SELECT product_type, count(*) AS visits, count(gap) AS followed_visits, avg(gap) AS mean_days,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days,
       avg((gap > 90)::INT) AS share_over_90
FROM gaps
GROUP BY product_type
