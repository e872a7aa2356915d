SELECT currency, quoted_at::DATE AS quoted_on, quote_id, eur_rate
FROM exchange_rates
WHERE currency NOT IN ('', 'EUR') AND eur_rate > 0
QUALIFY row_number() OVER (PARTITION BY currency, quoted_on ORDER BY quoted_at DESC, quote_id DESC) = 1
