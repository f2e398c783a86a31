"""Readers with declared schemas, page extractors and table writers."""
