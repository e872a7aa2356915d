-- Every exported row with its date read, or null where it cannot be.
WITH split AS (
    SELECT *,
           regexp_full_match(purchased_at, '\d\d?(\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}( \d\d?:\d\d(:\d\d)?)?') AS day_first,
           regexp_full_match(purchased_at, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d(:\d\d)?)?') AS year_first,
           list_resize(try_cast(regexp_extract_all(purchased_at, '\d+') AS INT[]), 6, 0) AS n
    FROM purchases
)
SELECT * EXCLUDE (day_first, year_first, n),
       CASE WHEN least(n[1], n[3]) = 0 OR n[4] > 23 OR n[5] > 59 OR n[6] > 59 THEN NULL
            WHEN day_first THEN try(make_timestamp(n[3], n[2], n[1], n[4], n[5], n[6]))
            WHEN year_first THEN try(make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6])) END AS bought_at
FROM split
