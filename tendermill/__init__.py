"""Tendermill: cleaning, warehousing and reporting of public procurement records on Spark."""

__version__ = "0.1.0"
