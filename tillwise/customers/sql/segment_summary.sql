WITH scoped AS (
    SELECT 'country' AS scope, * FROM customer_profile
    UNION ALL
    SELECT 'all', * REPLACE (NULL AS country) FROM customer_profile
)
SELECT scope, country, rfm_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY scope, country) AS customer_share,
       sum(monetary) AS revenue, avg(churn_flag) AS churn_rate, avg(bought_target_group) AS target_group_rate,
       sum(clv) AS total_clv, avg(clv) AS mean_clv
FROM scoped
GROUP BY scope, country, rfm_segment
