WITH monthly AS (
    SELECT product_id, currency, $month(created_at) AS order_month, sum(net) AS net_revenue,
           sum(net) - $total(cost) AS gross_margin, $total(units)::BIGINT AS quantity_sold
    FROM new_product_sales
    GROUP BY ALL
)
SELECT now.*, was.net_revenue AS previous_net_revenue, was.gross_margin AS previous_gross_margin,
       was.quantity_sold AS previous_quantity_sold, 100 * now.net_revenue / nullif(was.net_revenue, 0) AS revenue_index
FROM monthly now
LEFT JOIN monthly was ON now.product_id = was.product_id AND now.currency IS NOT DISTINCT FROM was.currency
    AND now.order_month = was.order_month + INTERVAL 1 MONTH
