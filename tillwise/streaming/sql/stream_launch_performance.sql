SELECT figures.* EXCLUDE (gross_margin_30, gross_margin_60, gross_margin_90)
FROM launch_performance figures
SEMI JOIN new_product_sales sale ON figures.product_id = sale.product_id
    AND figures.currency IS NOT DISTINCT FROM sale.currency AND launch_day BETWEEN 0 AND 89
