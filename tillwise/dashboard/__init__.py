"""The new-product dashboard: net revenue, cost, margin, quantity, inventory and launch metrics."""
