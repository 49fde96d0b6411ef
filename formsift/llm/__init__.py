"""Prepare a text corpus for language model training: scanning, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and ignore any columns they
do not reference, regardless of name. ``queries`` applies each operator to a directory of tables.
"""
