"""CRM analytics on the purchase export: scores, segments, lifetime value, retention and customer journeys."""
