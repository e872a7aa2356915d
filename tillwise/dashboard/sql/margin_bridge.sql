WITH lines AS (
    SELECT sale.*, coalesce(if(cost_currency = currency, quantity * cost_amount, NULL), cost) AS cost_then,
           created_at::DATE >= '2025-07-03' AS is_later
    FROM new_product_sales sale
    LEFT JOIN variant_history past ON sale.product_id = past.product_id AND sale.variant_id = past.variant_id
        AND valid_from <= created_at AND created_at < coalesce(valid_to, 'infinity')
    WHERE product_type IS DISTINCT FROM 'Gift Box' AND created_at::DATE BETWEEN '2025-01-02' AND '2025-12-31'
), skus AS (
    SELECT product_id, currency, $total(if(is_later, 0, quantity)) AS q0, $total(if(is_later, quantity, 0)) AS q1,
           $total(if(is_later, 0, net)) AS n0, $total(if(is_later, net, 0)) AS n1,
           $total(if(is_later, 0, cost_then))::DOUBLE AS c0, $total(if(is_later, cost_then, 0))::DOUBLE AS c1,
           q0 > 0 AND q1 > 0 AS in_both
    FROM lines
    GROUP BY product_id, currency, sku
)
SELECT product_id, currency, sum(n0 - c0) AS base_margin, sum(if(in_both, n0 - c0, n1 - c1)) AS after_range,
       sum(if(in_both, (n0 - c0) * q1 / q0, n1 - c1)) AS after_volume,
       sum(if(in_both, n1 - c0 * q1 / q0, n1 - c1)) AS after_price, sum(n1 - c1) AS current_margin
FROM skus
GROUP BY product_id, currency
