"""Readers for source tables and writers for output tables and intermediate results."""
