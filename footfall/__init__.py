"""Footfall: shopper-event analytics on PySpark, from raw requests to scored sessions and reports."""

__version__ = "0.1.0"
