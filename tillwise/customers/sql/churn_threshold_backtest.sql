WITH histories AS (
    SELECT max(purchased_at) FILTER (purchased_at < '2025-07-01') AS last_purchase,
           sum(amount) FILTER (purchased_at >= '2025-07-01' AND purchased_at < '2026-01-01') AS spent
    FROM purchases_clean
    GROUP BY email
), judged AS (
    SELECT *, $days(TIMESTAMP '2025-07-01' - last_purchase) > threshold_days AS is_flagged
    FROM (SELECT *, unnest([30, 60, 90, 120, 180, 270, 365]) AS threshold_days FROM histories)
    WHERE last_purchase IS NOT NULL
)
SELECT threshold_days, count(*) AS customers, count(*) FILTER (is_flagged) AS flagged,
       avg((spent IS NULL)::INT) FILTER (is_flagged) AS "precision",
       avg(is_flagged::INT) FILTER (spent IS NULL) AS recall,
       $total(if(is_flagged, spent, 0)) AS revenue_of_flagged
FROM judged
GROUP BY threshold_days
