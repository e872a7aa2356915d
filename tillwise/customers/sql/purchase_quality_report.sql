WITH judged AS (
    SELECT *,
           CASE WHEN email IS NULL THEN 'no_email'
                WHEN purchased_at IS NULL THEN 'no_date'
                WHEN bought_at IS NULL THEN 'bad_date'
                WHEN amount IS NULL THEN 'no_amount'
                WHEN row_key IN (SELECT row_key FROM purchases_trimmed) THEN 'kept'
                ELSE 'outlier' END AS outcome,
           row_number() OVER (PARTITION BY email, purchased_at, amount, order_id, product_name, product_type,
                              product_group, last_name, first_name, country, payment_status ORDER BY row_key) AS copy_no
    FROM parsed_purchases
)
SELECT $month(exported_at) AS export_month, outcome, count(*) AS row_count, $total(amount) AS amount_sum,
       count(*) FILTER (bought_at < exported_at - INTERVAL 48 HOURS) AS late_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM judged
GROUP BY ALL
