WITH paid_back AS (
    SELECT order_id, line_pos, sum(amount) AS refunded, sum(packs) AS packs, sum(restocked_packs) AS restocked
    FROM refund_lines
    WHERE outcome = 'matched'
    GROUP BY order_id, line_pos
), lines AS (
    SELECT product_id, sale.currency, net, refunded, packs,
           if(tax_pct > 0, (net - coalesce(refunded, 0)) * tax_pct / (100 + tax_pct), 0) AS line_tax,
           (quantity - coalesce(restocked, 0))::DOUBLE * cost_amount
               * if(cost_currency = sale.currency, 1, paid.eur_rate / earned.eur_rate) AS line_cost
    FROM new_product_sales sale
    JOIN new_variants USING (product_id, variant_pos)
    LEFT JOIN paid_back USING (order_id, line_pos)
    LEFT JOIN current_charges USING (order_id)
    LEFT JOIN rate_periods paid
        ON paid.currency = cost_currency AND paid.since <= sale.created_at::DATE AND sale.created_at::DATE < paid.until
    LEFT JOIN rate_periods earned ON earned.currency = sale.currency
        AND earned.since <= sale.created_at::DATE AND sale.created_at::DATE < earned.until
)
SELECT product_id, currency, sum(net) AS net_revenue, $total(refunded) AS refunds,
       $total(packs)::BIGINT AS refunded_packs, sum(line_tax) AS tax, net_revenue - refunds - tax AS kept_revenue,
       $total(line_cost) AS cogs, count(*) - count(line_cost) AS lines_without_cost, kept_revenue - cogs AS gross_margin
FROM lines
GROUP BY product_id, currency
