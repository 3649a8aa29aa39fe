"""Auditing, profiling and cleaning for feeds that arrive without keys or constraints."""
