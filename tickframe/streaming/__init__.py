"""Structured Streaming jobs. Each takes a stream and an output directory, and returns a ``StreamJob``.

Stateless jobs write to Spark's file sink, and deduplication uses Spark's state store. Jobs that depend on
event order run the batch operators on each micro-batch, prepending a few rows of persisted state.
This parallelizes a high-volume market or a large backlog across tasks, as in batch processing.
Rows may be unordered within a micro-batch, but micro-batches must follow arrival order.
"""
