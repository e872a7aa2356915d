-- The purchases before each cut-off without their outliers; the last cut-off stands for all time.
SELECT *
FROM purchases_clean
JOIN (SELECT unnest(['2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01', 'infinity'])::DATE AS cutoff)
    ON purchased_at < cutoff
QUALIFY 100 * (rank() OVER (PARTITION BY cutoff ORDER BY amount) - 1) <= 99 * (count(*) OVER (PARTITION BY cutoff) - 1)
