"""Batch jobs that read from a source and commit their results to a warehouse."""
