"""Hourly ride-demand forecasting by pickup zone, on Apache Spark."""

__version__ = "0.1.0"
