"""Readers for the landed change feed, raw line streams and direct snapshots."""
