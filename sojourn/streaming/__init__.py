"""Streaming jobs that incrementally update tables as files arrive.

Rows may arrive weeks late and must still be processed, so no job sets a watermark.
"""
