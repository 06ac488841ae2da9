"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (column names, thresholds and model files are arguments)
and, at its end, the query that applies it to the corpus tables of a folder.  Nothing outside this package
imports it.
"""
