"""Credit-risk features, profiles and default models on Apache Spark."""

__version__ = "0.1.0"
