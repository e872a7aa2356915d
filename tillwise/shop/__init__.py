"""Web-shop data: typed orders, the variant catalog and its history, order lines, and API extract validation."""
