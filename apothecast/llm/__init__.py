"""Corpus preparation for language model training: filtering, deduplication, mixing, encoding and search.

A document is a row with a bigint ``doc_id`` and a ``text`` column. Operators that return documents pass all other
columns through; a result column replaces an input column of the same name. Words are delimited by ASCII whitespace.
"""
