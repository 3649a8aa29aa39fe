"""The main pipeline: ingest both feeds, build three analysis tables and report on each."""
