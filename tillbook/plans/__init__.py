"""Runnable jobs: each reads the till's tables from a data folder and runs one job.

Every function takes ``(spark, data_dir)`` plus the job's own parameters and
returns a DataFrame. Jobs that write (snapshots, ledger appends, quarantines)
write under a new folder in the shared folder unless ``out_dir`` is given,
and return what they wrote, read back.
"""
