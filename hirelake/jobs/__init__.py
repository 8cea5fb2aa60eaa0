"""Batch jobs that write to a warehouse. Each is safe to retry after a failure."""
