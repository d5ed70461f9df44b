"""Operators that turn raw documents and chat logs into training data for language models.

Documents are rows with `doc_id` and `text` columns. Each operator reads only the columns it specifies.
Operators that return full documents pass all other columns through unchanged, regardless of their names.
"""
