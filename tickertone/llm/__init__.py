"""Operators that turn a table of documents into training data for a language model.

Each takes a DataFrame with ``doc_id`` (any orderable type) and ``text`` columns. Other columns are
ignored regardless of name, and null text is treated as empty. When text is split into tokens or
words, invalid UTF-8 bytes are treated as the replacement character. Text is never truncated.
Tasks process a few megabytes of text at a time, or a single document if it is larger.
"""
