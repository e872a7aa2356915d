WITH results AS (
    SELECT product_id, launch.product_type, date_trunc('quarter', published_at)::DATE AS launch_quarter,
           $total(if(launch_day BETWEEN 0 AND 29, units, 0))::BIGINT AS units_30
    FROM new_products launch
    LEFT JOIN new_product_sales USING (product_id)
    WHERE published_at < '2025-12-03'
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, rank() OVER (peers ORDER BY units_30 DESC) AS peer_rank,
       quantile_cont(units_30, 0.5) OVER peers AS peer_median, 100 * units_30 / nullif(peer_median, 0) AS peer_index
FROM results
WINDOW peers AS (PARTITION BY product_type, launch_quarter)
