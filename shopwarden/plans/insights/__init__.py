"""Analytics across sellers, weeks and markets for programme managers."""
