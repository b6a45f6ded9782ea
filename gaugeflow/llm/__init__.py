"""Operators that prepare text, pages and vectors as training data.

Each module holds one operator working on DataFrames with column names as
arguments; ``jobs`` applies them to the tables of a folder.
"""
