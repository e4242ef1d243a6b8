"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame transformation in its own module. Documents have an integer ``doc_id``
column and a ``text`` column. ``queries`` applies the operators to a directory of tables.
"""
