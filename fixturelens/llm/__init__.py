"""Preparation of text corpora for language-model training.

Operators over a ``documents`` table (doc_id, text, lang, source, n_chars):
filtering by quality, near-duplicate and line deduplication, benchmark
decontamination, source mixing, sharding and token output.  ``jobs`` has one
``(spark, root) -> DataFrame`` function for each.
"""
