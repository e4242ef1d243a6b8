"""Shelfmart: a bookshop's sales warehouse, book enrichment and profit models on Spark."""

__version__ = "0.1.0"
