WITH visits AS (
    SELECT list_sort(list(DISTINCT purchased_at::DATE)) AS d FROM purchases_trimmed GROUP BY email
), observed AS (
    SELECT year(d[1])::INT AS cohort_year, d[2] IS NOT NULL AS came_back,
           (coalesce(d[2], (SELECT max(purchased_at)::DATE FROM purchases_trimmed)) - d[1])::INT AS days
    FROM visits
), steps AS (
    SELECT step.cohort_year, step.days, count(*) AS waiting,
           count(*) FILTER (came_back AND observed.days = step.days) AS returned
    FROM (SELECT DISTINCT cohort_year, days FROM observed WHERE came_back) step
    JOIN observed ON observed.cohort_year = step.cohort_year AND observed.days >= step.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY cohort_year ORDER BY days) AS returned_share
FROM steps
