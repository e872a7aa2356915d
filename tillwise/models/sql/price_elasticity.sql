WITH centred AS (
    SELECT product_type, sku, ln(net / quantity) - avg(ln(net / quantity)) OVER offer AS x,
           ln(quantity) - avg(ln(quantity)) OVER offer AS y
    FROM new_product_sales
    WHERE quantity > 0 AND net >= 0.01
    WINDOW offer AS (PARTITION BY sku, currency)
)
SELECT product_type, count(*) AS observations, count(DISTINCT sku) AS skus,
       if(sum(x * x) < 0.000001, NULL, sum(x * y) / sum(x * x)) AS elasticity
FROM centred
GROUP BY product_type
