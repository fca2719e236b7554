"""Corpus preprocessing for LLM training: filtering, deduplication, scoring, packing and storage.

Operators take a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns. They read no other columns
unless documented, so extra columns can have any name. The rest of the library does not depend on
this package.
"""
