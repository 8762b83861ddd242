"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or of embedding vectors. Nothing
else in the library imports this package.
"""
