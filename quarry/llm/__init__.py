"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents, embeddings or chat
turns, and a small job that applies it to the tables of a folder.
"""
