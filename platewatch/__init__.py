"""Load, geocode, audit and search restaurant health inspections with Apache Spark."""

__version__ = "0.1.0"
