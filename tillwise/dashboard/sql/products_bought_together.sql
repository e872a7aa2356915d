WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, sku FROM line_net_revenue WHERE sku <> '')
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * a.baskets / (orders_a * orders_b) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY sku_a, sku_b, orders_a, orders_b, a.baskets
HAVING count(*) >= 3
