"""Batch jobs that combine operators with table I/O, validation and a job report."""
