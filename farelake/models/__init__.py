"""Statistical models of the price history."""
