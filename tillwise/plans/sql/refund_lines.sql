WITH items AS (
    SELECT refund_id, unnest(range(len(refund_items)))::INT AS item_pos, unnest(refund_items) AS item, order_id,
           $utc(refunded_at) AS paid_at, refund_status
    FROM (SELECT * FROM refund_docs
          QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY fetched_at DESC, doc_id DESC) = 1)
), judged AS (
    SELECT refund_id, item_pos, items.order_id, item.line_pos, paid_at AS refunded_at, $money(item.amount) AS amount,
           coalesce(item.quantity, 0) AS packs, if(item.restock_type = 'RETURN', packs, 0) AS restocked_packs,
           CASE WHEN refund_status IS DISTINCT FROM 'SUCCESS' THEN 'unpaid'
                WHEN paid_at IS NULL OR amount IS NULL THEN 'unreadable'
                WHEN known.order_id IS NULL THEN 'unknown_order'
                WHEN line.order_id IS NULL THEN 'not_sold'
                ELSE 'matched' END AS outcome,
           line.sku, line.currency, line.quantity
    FROM items
    LEFT JOIN current_orders known ON known.order_id = items.order_id
    LEFT JOIN line_net_revenue line ON line.order_id = items.order_id AND line.line_pos = item.line_pos
)
SELECT * EXCLUDE (sku, currency, quantity), if(outcome = 'matched', sku, NULL) AS sku,
       if(outcome = 'matched', currency, NULL) AS currency,
       outcome = 'matched' AND sum(packs) OVER (PARTITION BY order_id, line_pos, outcome) > coalesce(quantity, 0)
           AS over_refunded
FROM judged
