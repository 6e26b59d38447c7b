"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns, both of which may contain duplicates or
nulls. ``queries`` applies them to stored tables. Nothing else in the library depends on this package.
"""
