"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents, and beside it the
function ``(spark, folder)`` that applies it to ``<folder>/documents.parquet``
with production settings.
"""
