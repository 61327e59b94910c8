"""Operators that turn a raw text crawl into training data for language models.

Each module holds one operator; ``jobs`` applies them to whole tables.  Nothing
else in the library imports this package.
"""
