"""Batch jobs that read, validate and write data: cleaning, loading and refreshing the warehouse."""
