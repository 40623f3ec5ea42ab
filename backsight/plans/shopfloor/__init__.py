"""Monthly activity metrics per site and account, and their persisted tables."""
