SELECT * EXCLUDE (discounts, lines, fetched_at) FROM landed_orders
