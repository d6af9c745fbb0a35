"""Structured Streaming jobs.

Every stream writes through ``foreachBatch`` into sinks that are idempotent per
micro-batch (a replayed batch rewrites the same output), and keeps a
checkpoint, so a query stopped at any point and restarted neither loses nor
double-counts input. ``availableNow`` triggers process everything landed since
the last run and then stop, which suits scheduled catch-up runs.
"""
