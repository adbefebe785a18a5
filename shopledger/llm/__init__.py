"""Operators that prepare a text corpus for training language models; see ``README.md`` here.

Nothing else in the library imports this package.
"""
