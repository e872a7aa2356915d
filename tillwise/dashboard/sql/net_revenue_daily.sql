WITH daily AS (
    SELECT currency, created_at::DATE AS order_date, count(DISTINCT order_id) AS order_count,
           sum(gross) AS gross_revenue, sum(net) AS net_revenue
    FROM new_product_sales
    GROUP BY ALL
)
SELECT today.*, sum(past.net_revenue) FILTER (today.order_date - past.order_date < 7) AS net_revenue_7d,
       sum(past.net_revenue) FILTER (today.order_date - past.order_date < 28) AS net_revenue_28d,
       sum(past.net_revenue) AS net_revenue_to_date
FROM daily today
JOIN daily past ON today.currency IS NOT DISTINCT FROM past.currency AND past.order_date <= today.order_date
GROUP BY ALL
