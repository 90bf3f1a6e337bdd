"""Operators that prepare a text corpus for training language models.

Each module holds one operator, a function from DataFrames to DataFrames,
and the job that applies it to the landing tables.  Nothing else in the
library depends on this subpackage.
"""
