"""Corpus preprocessing for LLM training: filtering, deduplication, redaction, tokenization and packing.

All operators take DataFrames. `queries` applies each of them to the tables in a directory.
"""
