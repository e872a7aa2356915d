WITH groups AS (
    SELECT if(grouping(product_type) = 1, 'all', 'type') AS scope, product_type, count(*) AS row_count,
           quantile_cont(amount::DOUBLE, [0, 0.25, 0.5, 0.75, 0.9, 0.99, 1]) AS amounts
    FROM purchases_clean
    GROUP BY ROLLUP (product_type)
)
SELECT scope, product_type, unnest([0, 25, 50, 75, 90, 99, 100]) AS pct, row_count, unnest(amounts) AS quantile_amount
FROM groups
WHERE row_count > 0
