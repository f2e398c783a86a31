"""Price tracking: the price history of each product and comparisons between retailers."""
