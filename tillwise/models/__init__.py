"""Model-based counterparts of the rule-based analytics: churn, value, demand, clusters, offers and price effects."""
