"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of conversations, and a job that applies it
to the tables of one data folder.
"""
