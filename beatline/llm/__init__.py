"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder. Intermediate tables go to the shared folder named by
``spark.checkpoint.dir``.
"""
