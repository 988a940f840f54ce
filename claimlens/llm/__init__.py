"""Operators that turn raw documents into training data for language models.

Each module holds one operator as a function of DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
