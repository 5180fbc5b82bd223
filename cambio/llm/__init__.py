"""Preparation of text corpora for training language models.

Every module holds one operator: a ``DataFrame -> DataFrame`` function with its own
parameters, and beside it the query that applies the operator to the tables of a folder
(``documents``, ``pages``, ``conversations``, ``labels``) with production settings.

Text passes through Python workers in Arrow batches where a step needs byte arithmetic or
a tokenizer; grouping, joining and counting are Spark's.  Every operator accepts nulls in
any column, empty tables, repeated rows and extra columns.
"""
