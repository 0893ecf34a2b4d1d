"""Catalog, inventory and sales data processing for an online shop, on Apache Spark."""

__version__ = "0.1.0"
