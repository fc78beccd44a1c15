"""Preparation of training text: quality, duplicates, leaks, mixing, formats."""
