"""Operators that turn crawled pages and documents into training data for language models.

Operators take and return DataFrames. Unless documented otherwise, null text is treated as empty, other
columns pass through unchanged, and an added column replaces an input column of the same name.
"""
