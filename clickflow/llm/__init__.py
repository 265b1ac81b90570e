"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``):
token counts, quality rules, exact and near duplicates, repeated lines and
passages, pseudonyms, byte-level BPE, toxicity and sequence packing. ``jobs``
applies them to a folder of tables.
"""
