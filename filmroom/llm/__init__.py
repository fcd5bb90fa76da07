"""Operators that prepare text corpora for training language models.

Inputs must have ``doc_id`` (a 64-bit integer) and ``text`` columns. Each operator documents how it handles
nulls, duplicate rows and extra columns. Empty input produces empty output. Nothing else in the library
depends on this package.
"""
