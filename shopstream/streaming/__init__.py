"""Structured Streaming jobs and their sinks.

Every job reads its input with a declared schema, keeps its offsets in a
checkpoint, and writes through ``foreachBatch`` into a sink that is idempotent per
micro-batch, so a restart after a failure neither loses nor repeats rows.
"""
