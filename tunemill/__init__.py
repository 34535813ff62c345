"""Spark jobs for music service listening analytics."""

__version__ = "0.1.0"
