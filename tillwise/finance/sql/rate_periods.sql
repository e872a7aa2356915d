SELECT currency, quoted_on AS since, lead(quoted_on, 1, 'infinity') OVER (PARTITION BY currency ORDER BY quoted_on) AS until,
       quote_id, eur_rate
FROM closing_quotes
UNION ALL
SELECT 'EUR', '-infinity'::DATE, 'infinity'::DATE, NULL, 1
