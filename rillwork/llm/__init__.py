"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. `queries` applies each
operator to the tables in a data directory.
"""
