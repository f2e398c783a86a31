"""Preparation of text corpora for language-model training: filtering, deduplication, search, packing and formatting."""
