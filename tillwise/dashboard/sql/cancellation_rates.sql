WITH ordered AS (
    SELECT order_id, item.sku, epoch(cancelled_at - created_at) / 3600 AS hours, $total(item.quantity) AS packs
    FROM (SELECT order_id, created_at, cancelled_at, unnest(line_items) AS item FROM current_orders)
    WHERE created_at >= '2025-01-01' AND item.sku <> ''
    GROUP BY ALL
)
SELECT sku, count(*) AS order_count, count(hours) AS cancelled_orders, count(hours) / count(*) AS cancellation_rate,
       $total(if(hours IS NULL, 0, packs))::BIGINT AS cancelled_packs, quantile_cont(hours, 0.5) AS median_hours
FROM ordered
GROUP BY sku
