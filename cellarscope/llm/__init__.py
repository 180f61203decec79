"""Operators that turn a raw corpus of pages and documents into training data for language models.

Each operator takes a DataFrame and preserves its columns, unless an output column of the same name
overwrites one. Nothing else in the library depends on this subpackage.
"""
