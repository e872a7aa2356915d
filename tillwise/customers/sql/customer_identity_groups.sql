WITH RECURSIVE addressed AS (
    SELECT * FROM purchases_clean WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT a.email, b.email AS other
    FROM (SELECT DISTINCT email, order_id FROM addressed) a
    JOIN (SELECT DISTINCT email, order_id FROM addressed) b ON a.order_id = b.order_id AND a.order_id <> ''
), reachable AS (
    SELECT DISTINCT email, email AS other FROM addressed
    UNION
    SELECT reachable.email, links.other FROM reachable JOIN links ON reachable.other = links.email
), members AS (
    SELECT email, min(other) AS identity_email FROM reachable GROUP BY email
), groups AS (
    SELECT identity_email, count(DISTINCT email) AS group_size, count(DISTINCT order_id) AS group_orders,
           sum(amount) AS group_monetary, max(purchased_at) AS group_last_purchase
    FROM addressed
    JOIN members USING (email)
    GROUP BY identity_email
)
SELECT email, groups.* FROM members JOIN groups USING (identity_email)
