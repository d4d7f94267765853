"""Operators that prepare text corpora for training language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Words are
delimited by ASCII whitespace, and lines by line feeds.
"""
