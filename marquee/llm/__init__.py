"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the query that
applies it to a whole table.  Nothing else in the library imports this package.
"""
