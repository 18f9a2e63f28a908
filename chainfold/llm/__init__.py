"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Extra columns are allowed
and may have any name. When an operator adds columns to its input, they overwrite input columns of
the same name. Nothing outside this package depends on it.
"""
