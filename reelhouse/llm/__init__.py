"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to a data folder's tables.  Nothing outside this
subpackage depends on it.
"""
