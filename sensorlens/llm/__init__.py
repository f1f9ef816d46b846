"""Preparation of language-model training data: archives, duplicates, filters and tokens."""
