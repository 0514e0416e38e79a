"""Structured Streaming jobs over uploaded raw files.

Every job reads the upload folder as a stream (oldest file first), keeps
its progress in a checkpoint folder and writes through a sink that is
exactly-once on restart: Spark's file sink, or ``foreachBatch`` writes
keyed by the batch id so that a replayed batch replaces its own output.
"""
