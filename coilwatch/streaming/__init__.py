"""Structured Streaming jobs.

Each has a `start_` function that starts a query from a streaming DataFrame, and a job that processes all available
input in a data folder and returns the resulting table. When rerun with the same `output`, a job resumes from its
checkpoint without losing or duplicating rows. No job uses a watermark, because late rows must never be dropped.
"""
