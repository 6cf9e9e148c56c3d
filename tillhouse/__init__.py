"""Tillhouse: a daily retail data warehouse load and related jobs, built on Spark."""

__version__ = "0.1.0"
