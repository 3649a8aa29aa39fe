"""Incremental table updates for booking changes and reading corrections."""
