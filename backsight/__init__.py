"""Point-in-time sales history and period-over-period shop-floor metrics on Spark."""

__version__ = "0.1.0"
