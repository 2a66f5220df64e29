"""A star-schema warehouse for marketplace orders and seller leads, built on Spark."""

__version__ = "0.1.0"
