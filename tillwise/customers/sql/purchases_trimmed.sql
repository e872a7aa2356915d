SELECT * EXCLUDE (cutoff), row_number() OVER (PARTITION BY email ORDER BY purchased_at, row_key) AS purchase_no
FROM trimmed_by_cutoff
WHERE cutoff = 'infinity'
