"""Corpus preparation for LLM training: filtering, deduplication, source mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""
