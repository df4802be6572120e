"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables.  Nothing outside this package imports it.
"""
