"""Preparation of text corpora for language-model training.

Filters, de-duplicates, mixes, packs and shards a table of documents
(``doc_id``, ``text``, ``lang``, ``source``, ...). ``jobs`` holds the
ready-made queries over a data folder; the other modules hold the operators.
"""
