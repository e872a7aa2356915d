WITH marked AS (
    SELECT *,
           purchased_at >= lag(purchased_at) OVER (PARTITION BY email ORDER BY purchased_at) + INTERVAL 91 DAYS
               AS starts
    FROM purchases_clean
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY email ORDER BY purchased_at) AS spell FROM marked
)
SELECT email, min(purchased_at) AS spell_start, max(purchased_at) AS last_purchase, count(*) AS purchase_count,
       sum(amount) AS revenue,
       (SELECT max(purchased_at) FROM purchases_clean) >= last_purchase + INTERVAL 90 DAYS AS churned
FROM numbered
GROUP BY email, spell
