WITH sums AS (
    SELECT order_id, sum(gross) AS gross, sum(net) AS net FROM line_net_revenue GROUP BY order_id
)
SELECT order_id, currency, total_amount, coalesce(gross, 0) AS lines_gross, coalesce(net, 0) AS lines_net,
       total_amount - lines_net AS difference, line_count,
       coalesce(len([1 FOR i IN line_items IF i.quantity IS NULL OR $money(i.unit_price.amount) IS NULL]), 0)::INT
           AS unpriced_lines
FROM current_orders
LEFT JOIN sums USING (order_id)
WHERE created_at >= '2025-01-01' AND cancelled_at IS NULL AND coalesce(round(abs(difference), 9) > 0.02, true)
