"""Runnable jobs: each takes ``(spark, source_dir)``, reads the raw tables stored
as ``<source_dir>/<table>.parquet`` and returns the job's result DataFrame.
Jobs that load tables write them into a fresh database in the shared work
folder and return what a reader of the loaded table sees."""
