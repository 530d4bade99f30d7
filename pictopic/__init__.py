"""Topic classification and reporting for image posts, built on Apache Spark."""

__version__ = "0.1.0"
