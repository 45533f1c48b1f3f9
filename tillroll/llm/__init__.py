"""Operators that prepare a text corpus for training language models. ``jobs`` applies each to a folder of tables.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
