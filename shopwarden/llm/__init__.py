"""Operators that prepare training data for language models: filter, deduplicate, mix, format and pack a corpus.

Each operator is a DataFrame transformation. `queries` applies them to a directory of tables.
"""
