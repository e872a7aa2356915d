WITH daily AS (
    SELECT product_id, launch_day, published_at::DATE + launch_day AS calendar_date, $total(units)::BIGINT AS units
    FROM (SELECT *, unnest(range(90))::INT AS launch_day FROM new_products)
    LEFT JOIN new_product_sales USING (product_id, launch_day)
    GROUP BY ALL
)
SELECT *, (sum(units) OVER (PARTITION BY product_id ORDER BY launch_day))::BIGINT AS cumulative_units
FROM daily
WHERE calendar_date <= '2025-12-31'
