"""Statistical models of sales and pay."""
