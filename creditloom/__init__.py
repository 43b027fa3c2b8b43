"""Loan features, first-payment default scoring and model maintenance on Apache Spark."""

__version__ = "0.1.0"
