"""Structured Streaming jobs over the order feed.

Each job reads the feed as a file stream with its declared schema, keeps
its progress in a checkpoint folder next to the tables it writes, and runs
either continuously or with an available-now trigger. Sinks are idempotent:
file sinks commit through Spark's sink log, and ``foreachBatch`` sinks tag
each store commit with the micro-batch's epoch and skip an epoch that was
already committed, so a restart replays nothing twice.
"""
