"""Incremental versions of the jobs as Structured Streaming queries (``foreachBatch`` sinks).

Each stream keeps its state in tables, not in the stream's state store, and
every micro-batch is idempotent: replaying a batch id rewrites exactly what
that batch wrote before, so a restart from the checkpoint neither loses nor
double-counts anything.
"""
