"""Operators that turn a corpus of documents into training data for language models.

Each operator has its own module and works on DataFrames; ``queries`` applies them to a data directory. The rest
of the library does not depend on this package.
"""
