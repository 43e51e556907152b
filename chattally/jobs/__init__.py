"""Batch jobs that read and update stored tables."""
