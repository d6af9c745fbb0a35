"""Load plans: how results become tables (create, append, full refresh, upsert, publish)."""
