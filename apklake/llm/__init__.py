"""Prepare text corpora for language-model training: scanning, filtering, deduplication and tokenization.

Unless documented otherwise, each operator reads the ``doc_id`` and ``text`` columns, returns one row per input row,
and preserves the other columns. Output columns overwrite existing columns of the same name. The rest of apklake
does not depend on this package.
"""
