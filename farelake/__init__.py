"""Airfare price history, analytics and alerts on Apache Spark."""

__version__ = "0.1.0"
