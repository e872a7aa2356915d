WITH members AS (
    SELECT email, $month(first_purchase_date) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_journey
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INT AS months_since, cohort_size,
           count(DISTINCT email) AS active_customers, sum(amount) AS revenue
    FROM purchases_trimmed
    JOIN members USING (email)
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue), active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS value_per_customer
FROM cells
