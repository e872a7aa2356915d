WITH versions AS (
    SELECT DISTINCT order_id, doc_id, fetched_at, $utc(cancelled_at) IS NOT NULL AS is_cancelled,
           coalesce(list_sum([d.percentage FOR d IN discounts IF NOT isnan(d.percentage)]), 0) AS percent_off,
           coalesce(list_sum([$money(d.amount) FOR d IN discounts]), 0) AS amount_off,
           coalesce(list_sum([l.quantity * $money(l.unit_price.amount) FOR l IN line_items]), 0) AS gross
    FROM order_docs
), priced AS (
    SELECT *, if(is_cancelled, 0, gross)
              * greatest(0, round(1 - percent_off / 100 - if(gross > 0, amount_off / gross, 0), 14)) AS revenue
    FROM versions
), compared AS (
    SELECT $month(created_at) AS order_month, currency, now.revenue AS now_revenue, earlier.revenue AS earlier_revenue,
           CASE WHEN earlier.doc_id IS NULL THEN 'late'
                WHEN now.is_cancelled AND NOT earlier.is_cancelled THEN 'cancelled'
                WHEN round(abs(now.revenue - earlier.revenue), 9) > 0.005 THEN 'edited'
                ELSE 'unchanged' END AS reason
    FROM current_orders o
    JOIN priced now ON now.doc_id = o.doc_id
    LEFT JOIN priced earlier ON earlier.order_id = o.order_id AND $month(earlier.fetched_at) <= $month(created_at)
    WHERE created_at >= '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY earlier.fetched_at DESC, earlier.doc_id DESC) = 1
)
SELECT order_month, currency, reason, count(*) AS order_count, $total(earlier_revenue) AS reported_revenue,
       sum(now_revenue) AS current_revenue
FROM compared
GROUP BY order_month, currency, reason
