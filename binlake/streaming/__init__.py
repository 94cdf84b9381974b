"""Structured Streaming jobs: a clean (de-duplicated) change stream and the
long-running replication, wide-table and co-group jobs built on it."""
