"""Structured Streaming jobs: the live till.

Sources are folders of Parquet files read with their declared schemas; each
job checkpoints its progress under the folder it writes to, so a restart
resumes where it stopped. Sinks are either Spark's file sink (exactly once
through its own log) or ``foreachBatch`` writers that overwrite one folder per
micro-batch id, so replaying a batch after a failure rewrites the same rows
instead of adding them again.
"""
