SELECT * FROM order_charges QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY charge_id DESC) = 1
