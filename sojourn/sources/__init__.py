"""Utilities for reading source files and writing results to catalog tables."""
