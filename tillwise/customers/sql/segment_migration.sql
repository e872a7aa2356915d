WITH earlier AS (
    SELECT (cutoff + INTERVAL 3 MONTHS)::DATE AS cutoff, email, rfm_segment AS was FROM customers_by_cutoff
), moves AS (
    SELECT cutoff, coalesce(was, 'Absent') AS from_segment, coalesce(rfm_segment, 'Absent') AS to_segment,
           count(*) AS customers
    FROM earlier
    FULL JOIN customers_by_cutoff USING (cutoff, email)
    WHERE cutoff BETWEEN '2025-04-01' AND '2026-01-01'
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY cutoff, from_segment) AS from_share FROM moves
