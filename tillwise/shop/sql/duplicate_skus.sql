WITH repeated AS (
    SELECT sku, count(*) AS catalog_rows, count(DISTINCT variant_id) AS variants, count(DISTINCT product_id) AS products
    FROM product_catalog
    WHERE sku IS NOT NULL AND product_title IS NOT NULL
    GROUP BY sku
    HAVING count(*) > 1
)
SELECT repeated.*, if(variants > 1, 'shared_sku', 'repeated_fetch') AS cause, coalesce(n, 0) AS order_line_rows,
       order_line_rows - order_line_rows // catalog_rows AS surplus_rows
FROM repeated
LEFT JOIN (SELECT sku, count(*) AS n FROM order_lines GROUP BY sku) USING (sku)
