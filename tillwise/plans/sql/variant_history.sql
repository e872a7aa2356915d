WITH runs AS (
    SELECT *, fetch_no - row_number() OVER (PARTITION BY product_id, variant_id, sku, price, cost_amount, cost_currency
                                            ORDER BY fetch_no) AS run
    FROM variant_readings
)
SELECT product_id, variant_id, min(fetched_at) AS valid_from, last(next_fetch ORDER BY fetch_no) AS valid_to,
       sku, price, cost_amount, cost_currency
FROM runs
GROUP BY product_id, variant_id, sku, price, cost_amount, cost_currency, run
