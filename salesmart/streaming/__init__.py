"""Structured Streaming jobs: landed-file ingestion and continuously maintained metrics.

Each job reads a stream, processes every micro-batch with ``foreachBatch``
and keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.  Jobs are run with ``trigger(availableNow=True)``: they process
everything that has arrived and stop, which is how a scheduled incremental
load runs; a long-running trigger works the same way.
"""
