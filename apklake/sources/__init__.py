"""Readers and writers for input tables, file folders, the corpus store and result envelopes."""
