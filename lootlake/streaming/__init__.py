"""Streaming jobs that incrementally update stored tables as files arrive.

These jobs never drop late data, so they do not use watermarks. State is stored in tables that are
committed atomically with the output. Each micro-batch reads only the state relevant to its rows and
corrects any earlier results they affect. Batch processing is idempotent, so results are
exactly-once even when Spark replays a batch after a restart.
"""
