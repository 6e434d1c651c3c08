"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents, pages, vectors
or conversations, and a ``run_*`` function that applies it to a folder of
tables.
"""
