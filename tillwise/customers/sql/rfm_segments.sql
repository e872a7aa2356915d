SELECT email, recency, frequency, rfm_score, rfm_segment FROM assessed_customers
