"""Daily product recommendations for advertisers, computed from their logs on Spark."""

__version__ = "0.1.0"
