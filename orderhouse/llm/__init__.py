"""Preparation of text corpora for language-model training.

Each module holds one operator and the job that runs it over a folder of
tables (``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages``).
No other part of the library imports this subpackage.
"""
