"""Prepare text corpora for language-model training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``, and ignore or
pass through any other columns. ``queries`` applies each operator to the tables in a data folder.
"""
