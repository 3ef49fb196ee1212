"""PySpark cleaning, validation and reporting for manually entered lending records."""

__version__ = "0.1.0"
