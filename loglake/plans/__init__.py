"""Batch jobs that update a lake's files and tables."""
