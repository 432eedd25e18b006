"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of one folder. Nothing outside this subpackage imports it.
"""
