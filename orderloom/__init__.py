"""Order analytics on Spark: from dirty order feeds to a star schema, metrics and models."""

__version__ = "0.1.0"
