"""Batch jobs.

Each module has DataFrame transformations, which contain the logic, and entry points
of the form ``job(spark, data_dir)``, which read the feeds. An entry point that writes tables
takes a ``warehouse`` and creates a temporary one if none is given.
"""
