"""Preparation of text for training language models.

Each module holds one operator over plain DataFrames: quality rules, language
identification, fingerprints, page text extraction, near-duplicate detection,
toxicity tagging, tokenisation, sharding, source mixing and chat formatting.
Nothing else in the library depends on this package.
"""
