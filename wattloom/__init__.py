"""Hourly electric load features, profiles and forecasts for many regions, on Apache Spark."""

__version__ = "0.1.0"
