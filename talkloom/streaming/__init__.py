"""Structured Streaming jobs over the viewing log and the request log.

Every job keeps a checkpoint, so a stopped job restarts where it left off:
file sinks commit each micro-batch atomically, and keyed tables are written
per micro-batch id and read as the newest row per key, so a replayed batch
never counts twice.
"""
