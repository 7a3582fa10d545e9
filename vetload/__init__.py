"""Service workload, billing and ward analytics for a chain of veterinary hospitals, on Apache Spark."""

__version__ = "0.1.0"
