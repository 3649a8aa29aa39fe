"""Analyses of hotel demand and guest flows between hotels."""
