"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation and sharding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null text is treated as
an empty string, and empty input produces an empty result. Operators that add columns overwrite existing columns with
the same name and preserve all others.
"""
