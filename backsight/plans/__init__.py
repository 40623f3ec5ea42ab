"""Batch jobs and reports, organised by domain."""
