"""Batch jobs that write to stored tables. All are safe to rerun after a failure."""
