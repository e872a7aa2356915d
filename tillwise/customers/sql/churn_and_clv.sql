SELECT email, recency, churn_flag, aov, frequency_count, expected_lifespan_years, clv FROM assessed_customers
