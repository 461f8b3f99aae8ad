"""Corpus-wide analyses of what apps use, how they change and how they are related.

Studies reduce files to narrow rows of findings before any shuffle or join, and count duplicate corpus rows
once. Studies of the latest releases take a ``LatestCorpus``; tracker studies take the ``TrackerRules``
of a single tracker list.
"""
