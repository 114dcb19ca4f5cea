"""Delivery-operations analytics on Spark: cleaning, batch reports and a live monitor."""

__version__ = "0.1.0"
