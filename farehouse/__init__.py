"""A lakehouse for metered cab trips, built from Spark DataFrame and streaming jobs."""

__version__ = "0.1.0"
