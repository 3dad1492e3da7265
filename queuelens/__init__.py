"""Spark jobs for amusement park queue wait-time analytics."""

__version__ = "0.1.0"
