"""Preparing text corpora for language-model training.

Operators score, filter, deduplicate, clean, tokenise and format documents,
web pages, embeddings and conversations.  Each module holds one operator
that takes and returns DataFrames; ``queries`` holds entry points taking
``(spark, path)``.
"""
