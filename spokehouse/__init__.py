"""Data warehouse, privacy and analytics jobs for a bike-rental network, built on Apache Spark."""

__version__ = "0.1.0"
