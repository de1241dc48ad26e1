"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator has its own module with a general-purpose API, and `queries` applies them to the
stored tables. Nothing else in the library imports this package.
"""
