SELECT order_id, doc_id, fetched_at, order_name, $utc(created_at) AS created_at, $utc(cancelled_at) AS cancelled_at,
       $money(total_price.amount) AS total_amount, total_price.currency_code AS currency,
       buyer.email AS customer_email, coalesce(len(discounts), 0)::INT AS discount_count,
       coalesce(len(line_items), 0)::INT AS line_count, discounts, line_items
FROM order_docs
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, doc_id DESC) = 1
