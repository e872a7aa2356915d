SELECT email,
       min(purchased_at) AS first_purchase_date,
       arg_min(product_name, purchase_no) AS first_product,
       max(purchased_at) AS last_purchase_date,
       string_agg(coalesce(product_type, ''), ' > ' ORDER BY purchase_no) AS product_sequence,
       max(coalesce(product_group, '') IN ('Akademie1990', 'AKADEMIE', 'Akademie 3750'))::INT AS bought_target_group,
       arg_min(last_name, purchase_no) AS last_name,
       arg_min(first_name, purchase_no) AS first_name,
       arg_min(country, purchase_no) AS country,
       arg_min(payment_status, purchase_no) AS payment_status
FROM purchases_trimmed
GROUP BY email
