"""Spark jobs for hotel booking and weather analytics."""

__version__ = "0.1.0"
