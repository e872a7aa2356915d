SELECT email, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, rfm_segment, churn_flag, aov,
       frequency_count, expected_lifespan_years, clv, customer_journey.* EXCLUDE (email)
FROM assessed_customers
JOIN customer_journey USING (email)
