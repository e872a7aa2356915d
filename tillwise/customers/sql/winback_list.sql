SELECT country, (row_number() OVER (PARTITION BY country ORDER BY monetary DESC, recency, email))::INT AS list_rank,
       email, first_name, last_name, rfm_segment, recency, monetary, clv, bought_target_group
FROM customer_profile
WHERE churn_flag = 1 AND monetary > 0 AND contains(email, '@')
QUALIFY list_rank <= 100
