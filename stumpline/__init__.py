"""Load, validate, monitor and analyse ball-by-ball cricket feeds with Spark."""

__version__ = "0.1.0"
