"""Load, clean and analyse city service requests ("tickets") on Apache Spark."""

__version__ = "0.1.0"
