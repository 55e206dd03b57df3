"""A Spark lakehouse for market prices, trades and news headlines."""

__version__ = "0.1.0"
