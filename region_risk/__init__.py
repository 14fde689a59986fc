"""Week-ahead forecasts of conflict severity per province, built on PySpark."""

__version__ = "0.1.0"
