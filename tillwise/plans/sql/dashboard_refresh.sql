WITH latest AS (
    SELECT entity, page_id, edge_pos
    FROM page_nodes
    WHERE (node ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, node ->> 'id'
                               ORDER BY fetched_at DESC, page_id DESC, edge_pos DESC) = 1
), variants AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS listings
    FROM landed_variants
    JOIN latest USING (page_id, edge_pos)
    WHERE entity = 'products' AND year(published_at) = 2025 AND product_title IS NOT NULL
), reductions AS (
    SELECT page_id, edge_pos, sum(discount_pct_exact) AS percent_off, sum(discount_amount) AS amount_off
    FROM landed_discounts
    GROUP BY ALL
), lines AS (
    SELECT sku, created_at, line_item_currency_code AS currency, quantity, total_quantity, percent_off, amount_off,
           coalesce(quantity * line_item_amount, 0) AS gross, sum(gross) OVER (PARTITION BY order_id) AS order_gross
    FROM order_pages_load
    JOIN latest USING (page_id, edge_pos)
    JOIN landed_line_items USING (page_id, edge_pos)
    LEFT JOIN reductions USING (page_id, edge_pos)
    WHERE entity = 'orders' AND created_at >= '2025-01-01' AND cancelled_at IS NULL
), sales AS (
    SELECT product_id, currency, total_quantity, lines.created_at::DATE - published_at::DATE AS launch_day,
           gross * greatest(0, round(1 - coalesce(percent_off, 0) / 100
                                     - if(order_gross > 0, coalesce(amount_off, 0) / order_gross, 0), 14)) AS net,
           if(cost_currency = currency, quantity * $money(cost_amount), NULL) AS cost
    FROM lines
    JOIN variants USING (sku)
    WHERE listings = 1
), launches AS (
    SELECT product_id, product_title, published_at, $total(inventory_quantity)::BIGINT AS stock
    FROM variants
    GROUP BY ALL
)
SELECT product_id, currency, product_title, published_at, $total(net) AS net_revenue, $total(cost) AS cogs,
       net_revenue - cogs AS gross_margin, 100 * gross_margin / nullif(net_revenue, 0) AS gross_margin_pct,
       $total(total_quantity)::BIGINT AS quantity_sold, stock AS inventory_quantity,
       $total(if(launch_day BETWEEN 0 AND 29, net, 0)) AS net_revenue_30,
       $total(if(launch_day BETWEEN 0 AND 59, net, 0)) AS net_revenue_60,
       $total(if(launch_day BETWEEN 0 AND 89, net, 0)) AS net_revenue_90
FROM launches
LEFT JOIN sales USING (product_id)
GROUP BY product_id, currency, product_title, published_at, stock
