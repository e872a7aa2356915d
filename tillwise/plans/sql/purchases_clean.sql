SELECT * EXCLUDE (exported_at, bought_at) REPLACE ($email(email) AS email, bought_at AS purchased_at)
FROM parsed_purchases
WHERE email IS NOT NULL AND bought_at IS NOT NULL AND amount IS NOT NULL
