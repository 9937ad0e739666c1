"""Operators that turn crawled pages, documents and chats into training data for language models.

Each subpackage implements one operator, and ``queries`` applies each to a directory of tables. Nothing else in
the library imports this package.
"""
