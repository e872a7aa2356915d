WITH lines AS (
    SELECT sale.*, if(cost_currency = currency, quantity * cost_amount, NULL) AS cost_then
    FROM new_product_sales sale
    LEFT JOIN variant_history past ON sale.product_id = past.product_id AND sale.variant_id = past.variant_id
        AND valid_from <= created_at AND created_at < coalesce(valid_to, 'infinity')
)
SELECT product_id, currency, count(*) AS line_count, count(*) - count(cost_then) AS fallback_lines,
       sum(net) AS net_revenue, $total(cost) AS cogs_current, $total(coalesce(cost_then, cost)) AS cogs_at_sale,
       net_revenue - cogs_current AS margin_current, net_revenue - cogs_at_sale AS margin_at_sale
FROM lines
GROUP BY product_id, currency
