"""Validated loads and data quality audits for rows that reports would silently drop or double-count."""
