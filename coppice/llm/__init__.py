"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Every operator takes DataFrames and the names of the columns it
reads. Other columns are ignored, or passed through by filters, so they never collide with an operator's own columns.
"""
