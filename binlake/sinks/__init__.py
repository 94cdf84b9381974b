"""Keyed replica targets: create, upsert, read the current state."""
