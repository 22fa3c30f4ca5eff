"""Integrate sales data from multiple order systems into a star-schema warehouse with Spark."""

__version__ = "0.1.0"
