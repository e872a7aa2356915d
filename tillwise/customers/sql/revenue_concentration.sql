WITH ranked AS (
    SELECT email, monetary, row_number() OVER best_first AS revenue_rank,
           sum(greatest(monetary, 0)) OVER best_first AS cumulative_revenue, sum(greatest(monetary, 0)) OVER () AS total
    FROM assessed_customers
    WINDOW best_first AS (ORDER BY monetary DESC, email)
)
SELECT * EXCLUDE (total), cumulative_revenue::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN monetary > 0 AND 100 * (cumulative_revenue - monetary) < 80 * total THEN 'A'
            WHEN monetary > 0 AND 100 * (cumulative_revenue - monetary) < 95 * total THEN 'B'
            ELSE 'C' END AS value_class
FROM ranked
