"""Preparation of text, page and vector tables for training language models.

Each module holds one operator on DataFrames and the query that applies it to a folder
of Parquet tables:

- ``language``: language identification.
- ``line_templates``: lines whose template recurs across unrelated documents.
- ``shingle_join``: documents with nearly the same word shingles.
- ``repeated_passages``: long word sequences that occur more than once.
- ``secrets``: credentials and keys in text.
- ``url_rules``: allow and block decisions for page addresses.
- ``packing``: token sequences of fixed length with little padding.
- ``byte_pairs``: byte-level tokenising and its inverse.
- ``vector_join``: vectors within a cosine threshold.
- ``vector_search``: nearest neighbours of query vectors.
- ``filter_audit``: what filters of documents remove in every order.
- ``personal_data``: addresses, numbers and other identifiers of persons in text.
- ``vector_codes``: compression of vectors to a few bytes.
"""
