"""Incremental, restart-safe versions of the keyed listing jobs."""
