"""Structured Streaming jobs over the message log.

Offline, the log is a folder of landed files read with Spark's file stream
source; in production the same columns come from ``readStream.format("kafka")``.
Every query gets its own checkpoint location, so offsets and aggregate state
survive a restart.
"""
