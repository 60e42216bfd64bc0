"""Corpus preparation for language model training: filtering, deduplication, scoring and mixing.

The operators take and return DataFrames. Nothing else in the library depends on this package.
"""
