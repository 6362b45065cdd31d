"""Batch jobs that compose operators and persist their results. All are safe to rerun."""
