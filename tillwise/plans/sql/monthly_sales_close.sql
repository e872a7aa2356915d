WITH entries AS (
    SELECT order_id, created_at::DATE AS booked_on, currency, net AS sold, NULL AS shipped, NULL AS refunded
    FROM line_net_revenue
    UNION ALL
    SELECT order_id, created_at::DATE, currency, NULL, shipping_amount, NULL
    FROM current_orders
    JOIN current_charges USING (order_id)
    WHERE shipping_amount IS NOT NULL AND order_id IN (SELECT order_id FROM line_net_revenue)
    UNION ALL
    SELECT order_id, refunded_at::DATE, currency, NULL, NULL, -amount FROM refund_lines WHERE outcome = 'matched'
), taxed AS (
    SELECT entries.*, eur_rate, coalesce(sold, shipped, refunded) AS booked,
           if(tax_pct > 0, booked * tax_pct / (100 + tax_pct), 0) AS included
    FROM entries
    LEFT JOIN current_charges USING (order_id)
    LEFT JOIN rate_periods rate ON rate.currency = entries.currency AND since <= booked_on AND booked_on < until
)
SELECT $month(booked_on) AS booking_month, currency, $total(sold) AS sales, $total(shipped) AS shipping,
       $total(refunded) AS refunds, sum(included) AS tax, sum(booked - included) AS net_sales,
       $total((booked - included) * eur_rate) AS net_sales_eur, count(*) - count(eur_rate) AS unconverted_entries
FROM taxed
GROUP BY booking_month, currency
