"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames of documents or
conversations; ``jobs`` runs them over a data folder.
"""
