"""MLlib forecasts of next-period per capita growth, with out-of-time validation."""
