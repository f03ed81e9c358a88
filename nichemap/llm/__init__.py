"""Preparing text corpora for language models: filtering, deduplicating, tokenising, packing and searching.

Nothing else in the library depends on this package.
"""
