"""Tripmart turns raw taxi-trip files into a validated star schema on Apache Spark."""

__version__ = "0.1.0"
