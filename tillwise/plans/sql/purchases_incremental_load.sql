SELECT $month(clean.purchased_at) AS purchase_month, count(*) AS row_count, count(DISTINCT clean.email) AS customers,
       sum(clean.amount) AS amount_sum, count(DISTINCT exported_at) AS export_count,
       max(exported_at) AS last_exported_at
FROM purchases_clean clean
JOIN purchases USING (row_key)
GROUP BY ALL
