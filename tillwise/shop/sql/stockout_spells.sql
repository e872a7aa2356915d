WITH runs AS (
    SELECT *, lead(fetched_at) OVER in_time AS next_reading,
           row_number() OVER in_time
               - row_number() OVER (PARTITION BY product_id, variant_id, stock <= 0 ORDER BY fetched_at) AS run
    FROM variant_readings
    WHERE stock IS NOT NULL
    WINDOW in_time AS (PARTITION BY product_id, variant_id ORDER BY fetched_at)
)
SELECT product_id, variant_id, min(fetched_at) AS out_since, last(next_reading ORDER BY fetched_at) AS restocked_at,
       count(*) AS readings, min(stock) AS lowest_stock, epoch(restocked_at - out_since) / 86400 AS days_out
FROM runs
WHERE stock <= 0
GROUP BY product_id, variant_id, run
