"""Structured Streaming jobs over the message log.

Sinks are made replay-safe with ``foreachBatch``: each micro-batch writes
only partitions named by its own ``batch_id`` (dynamic partition overwrite),
so when Spark re-runs a batch after a failure, the batch replaces its own
output instead of appending twice. Keyed tables are read "last version wins".
"""
