"""Spark jobs that turn raw grocery feeds and stored web pages into a linked product catalogue.

Modules:
  sources    table readers with declared schemas, page extractors and table writers
  functions  column expressions (text cleaning, size parsing, tagging, similarity scoring)
  operators  table-level building blocks (current rows, joins, dedup, dense ids, checks)
  plans      whole jobs that read a folder of feed tables and return a DataFrame
  streaming  incremental loads built on Structured Streaming
"""
