"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the query that applies it to a
whole table of a data folder. Nothing outside this package imports it.
"""
