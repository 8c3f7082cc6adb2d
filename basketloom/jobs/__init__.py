"""Batch jobs that read from or write to storage."""
