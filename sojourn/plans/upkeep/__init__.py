"""Warehouse maintenance jobs: format conversion, PII erasure and data mart publishing."""
