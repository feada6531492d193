"""Wattmill: batch and streaming analytics for half-hourly smart-meter data on Spark."""

__version__ = "0.2.0"
