"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. An operator that returns its input rows
preserves their other columns, except that a result column replaces an input column of the same name.
"""
