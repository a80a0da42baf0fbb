"""Preparation of training text: selection, mixing, deduplication, secret scans, scoring and packing."""
