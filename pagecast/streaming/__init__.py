"""Structured Streaming jobs that keep the keyed views current.

Every job reads a landing folder of Parquet files as a stream, resumes from its own checkpoint,
and writes to a table that stays correct under restarts and replayed micro-batches.
"""
