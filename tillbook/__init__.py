"""Load, catalog, audit and report on retail transactions with PySpark."""

__version__ = "0.1.0"
