"""Structured Streaming jobs.

The streams reuse the batch operators; they add only sources, watermarks,
state and sinks. Every query has its own checkpoint, and every sink is either
Spark's exactly-once file sink or a ``foreachBatch`` writer with one folder per
micro-batch that is written once, so a retried batch adds nothing.
"""
