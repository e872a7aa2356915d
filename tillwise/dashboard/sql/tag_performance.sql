WITH tagged AS (
    SELECT DISTINCT product_id, lower(trim(unnest(tags), ' ')) AS tag FROM current_products
)
SELECT tag, currency, count(DISTINCT product_id) AS products, sum(net) AS net_revenue,
       sum(net) - $total(cost) AS gross_margin, $total(units)::BIGINT AS quantity_sold
FROM new_product_sales
LEFT JOIN (SELECT * FROM tagged WHERE tag <> '') USING (product_id)
GROUP BY ALL
