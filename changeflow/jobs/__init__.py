"""Batch jobs that write to a store: loading, maintenance and reporting."""
