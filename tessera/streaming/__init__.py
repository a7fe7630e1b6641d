"""Incremental, restart-safe versions of the counting jobs."""
