"""Readers, writers and schemas for text files, flight CSV, document dumps and keyed tables."""
