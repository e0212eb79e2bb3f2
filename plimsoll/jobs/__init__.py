"""Batch jobs that read and write files and tables, and are safe to rerun."""
