"""Operators that turn raw text tables into training data for language models.

Every operator takes a DataFrame of documents and returns a DataFrame. A missing text counts as
an empty one unless the operator says otherwise.
"""
