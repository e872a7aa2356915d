WITH items AS (
    SELECT order_id, created_at, unnest(range(line_count))::INT AS line_pos, unnest(line_items) AS item,
           coalesce(list_sum([d.percentage FOR d IN discounts IF NOT isnan(d.percentage)]), 0) AS percent_off,
           coalesce(list_sum([$money(d.amount) FOR d IN discounts]), 0) AS amount_off
    FROM current_orders
    WHERE created_at >= '2025-01-01' AND cancelled_at IS NULL
), priced AS (
    SELECT *, coalesce(item.quantity * $money(item.unit_price.amount), 0)::DECIMAL(38, 4) AS gross,
           sum(gross) OVER (PARTITION BY order_id) AS order_gross
    FROM items
)
SELECT order_id, line_pos, created_at, item.sku, item.unit_price.currency_code AS currency, item.quantity,
       try_cast(try(item.quantity * $pack(item.sku)::HUGEINT) AS BIGINT) AS units, gross,
       gross * greatest(0, round(1 - percent_off / 100 - if(order_gross > 0, amount_off / order_gross, 0), 14)) AS net
FROM priced
