"""Batch jobs. Each reads its inputs or fails with an error message, writes its output and returns a report."""
