"""Operators that clean, deduplicate, label and encode text corpora for model training.

Each module holds one operator as functions over a DataFrame with ``doc_id``
and ``text`` columns; other columns are ignored. ``queries`` applies them to
the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables.
"""
