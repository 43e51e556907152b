"""Readers and writers: export files, the message log, the member directory and stored tables."""
