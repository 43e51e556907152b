"""Chat analytics on Spark: publish message exports, maintain running counts and build reports."""

__version__ = "0.1.0"
