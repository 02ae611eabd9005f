"""A sales warehouse and forecasting library for Apache Spark."""

__version__ = "0.1.0"
