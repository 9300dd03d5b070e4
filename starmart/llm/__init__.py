"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this package.
"""
