"""Structured Streaming jobs that incrementally update tables as files arrive.

Transaction lines can arrive months late and must still be counted, so no job sets a watermark.
Every sink is either Spark's file sink or an upsert of absolute values, so replaying a micro-batch
is idempotent.
"""
