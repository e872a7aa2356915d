WITH days AS (
    SELECT currency, DATE '2024-11-01' + unnest(range(516))::INT AS rate_date
    FROM (SELECT DISTINCT currency FROM rate_periods)
)
SELECT days.currency, rate_date, eur_rate, quote_id, if(quote_id IS NULL, NULL, rate_date - since)::INT AS age_days
FROM days
LEFT JOIN rate_periods rate ON rate.currency = days.currency AND since <= rate_date AND rate_date < until
