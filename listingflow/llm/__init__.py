"""Corpus preparation for language-model training: clean, deduplicate, mix, shard and tokenize documents.

Each module holds one operation on a DataFrame of documents and takes its column names as
arguments. ``jobs`` applies the operations to a folder of tables.
"""
