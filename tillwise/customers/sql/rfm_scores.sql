SELECT email, recency, frequency, monetary, frequency_rank, r_score, f_score, m_score, rfm_score FROM assessed_customers
