"""Country-year economic panels on Spark: ingestion, models, risk scores, forecasts and data quality checks."""

__version__ = "0.1.0"
