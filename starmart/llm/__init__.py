"""Preparing a text corpus for language-model training: quality, copies, leaks, chats, tokens, shards.

Operators take DataFrames with ``doc_id`` and ``text`` (other columns are ignored unless a
docstring says otherwise) and return DataFrames. Nothing else in the library imports this package.
"""
