"""Batch jobs that read the input tables, report on the run and update stored tables."""
