WITH months AS (
    SELECT unnest(generate_series($month(min(purchased_at)), max(purchased_at), INTERVAL 1 MONTH)) AS opens
    FROM purchases_trimmed
), states AS (
    SELECT opens, email,
           bool_or(purchased_at < opens) AS known,
           bool_or(purchased_at < opens AND purchased_at > opens - INTERVAL 91 DAYS) AS at_start,
           bool_or(purchased_at > opens + INTERVAL 1 MONTH - INTERVAL 91 DAYS) AS at_end
    FROM months
    JOIN purchases_trimmed ON purchased_at < opens + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT opens::DATE AS month_start, count(*) FILTER (at_start) AS active_start,
       count(*) FILTER (at_end AND NOT known) AS new_customers,
       count(*) FILTER (at_end AND known AND NOT at_start) AS reactivated,
       count(*) FILTER (at_start AND NOT at_end) AS churned, count(*) FILTER (at_end) AS active_end,
       churned / nullif(active_start, 0) AS churn_rate
FROM states
GROUP BY opens
