"""Payment-fraud analytics on Spark: features, statistics, models, thresholds and monitoring."""

__version__ = "0.1.0"
