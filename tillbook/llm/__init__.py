"""Operators that turn raw pages and documents into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. All operators treat null
text as an empty string and process the full text without truncation.
"""
