"""Structured Streaming job execution and stateful micro-batch operators.

Plain aggregations use Spark's built-in state store. Order-dependent operators run the library's
batch operators in ``foreachBatch`` and persist their state in a table between batches.
Unlike a per-key state function, this allows a hot key to be processed by many tasks in parallel
and lateness to be evaluated per row rather than per batch.
"""
