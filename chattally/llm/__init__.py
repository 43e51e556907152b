"""Operators that turn a raw corpus into training data for language models.

This package is optional: the rest of the library does not import it.
"""
