"""Preparation of training text: scoring, cleaning, de-duplication, formatting, encoding and search."""
