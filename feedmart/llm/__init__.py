"""Preparation of training text: quality, de-duplication, privacy, tokens and packing."""
