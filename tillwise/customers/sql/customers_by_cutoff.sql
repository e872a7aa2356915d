-- Scores, segment and value of every customer as of each cut-off. Edges are kept in twelfths, so they are exact.
WITH totals AS (
    SELECT cutoff, email, max(purchased_at) AS last_purchase_date, count(DISTINCT order_id) AS frequency,
           sum(amount) AS monetary, sum(amount)::DOUBLE / count(*) AS aov
    FROM trimmed_by_cutoff
    GROUP BY ALL
), metrics AS (
    SELECT *, $days(max(last_purchase_date) OVER (PARTITION BY cutoff) - last_purchase_date) + 1 AS recency,
           row_number() OVER (PARTITION BY cutoff ORDER BY frequency, email) AS frequency_rank
    FROM totals
), sorted AS (
    SELECT cutoff, count(*) AS n, list(recency ORDER BY recency) AS rs, list(monetary ORDER BY monetary) AS ms
    FROM metrics
    GROUP BY cutoff
), twelfths AS (
    SELECT cutoff, step, (n - 1) * step // 12 + 1 AS i, (n - 1) * step % 12 AS part,
           rs[i] * (12 - part) + rs[least(i + 1, n)] * part AS r_edge,
           12 + (n - 1) * step AS f_edge,
           ms[i] * (12 - part) + ms[least(i + 1, n)] * part AS m_edge
    FROM (SELECT *, unnest(range(13)) AS step FROM sorted)
), edges AS (
    SELECT *, greatest(1, count(DISTINCT m_edge) FILTER (step % 3 = 0) OVER (PARTITION BY cutoff) - 1) AS m_bins
    FROM twelfths
), scored AS (
    SELECT metrics.*,
           (4 - count(*) FILTER (step IN (3, 6, 9) AND r_edge < 12 * recency))::INT AS r_score,
           (1 + count(*) FILTER (step IN (3, 6, 9) AND f_edge < 12 * frequency_rank))::INT AS f_score,
           (1 + count(*) FILTER (step BETWEEN 1 AND 11 AND step * m_bins % 12 = 0 AND m_edge < 12 * monetary))::INT
               AS m_score
    FROM metrics
    JOIN edges USING (cutoff)
    GROUP BY ALL
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score,
       CASE WHEN recency <= 71 AND frequency = 1 THEN 'New Customers'
            WHEN frequency >= 5 AND rfm_score SIMILAR TO '44[34]' THEN 'Champions'
            WHEN frequency >= 4 AND rfm_score SIMILAR TO '[34][34][234]' THEN 'Loyal Customers'
            WHEN frequency >= 2 AND rfm_score SIMILAR TO '[234][234][234]' THEN 'Potential Loyalist'
            WHEN frequency >= 1 AND rfm_score SIMILAR TO '[12][234][234]' THEN 'Needs Attention'
            WHEN rfm_score SIMILAR TO '1[12][12]' THEN 'At Risk'
            ELSE 'Others' END AS rfm_segment,
       (recency > 90)::INT AS churn_flag,
       frequency AS frequency_count,
       if(recency > 90, 0.5, 1.5)::DOUBLE AS expected_lifespan_years,
       aov * frequency * expected_lifespan_years AS clv
FROM scored
