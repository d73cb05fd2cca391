"""Operators that turn a crawl into training data for language models.

Each module contains one DataFrame transformation or a shared helper.
``jobs`` applies them to the tables in a data directory. Nothing else in the library depends on this
subpackage.
"""
