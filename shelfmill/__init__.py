"""Shelfmill: build a typed book catalog and reports from stored shop pages and dumps."""

__version__ = "0.1.0"
