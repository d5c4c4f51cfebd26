"""Operators for preparing training text: quality, duplicates, leaks, personal data, tokens."""
