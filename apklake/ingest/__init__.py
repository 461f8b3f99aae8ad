"""Ingest downloaded packages and their decoded trees into the corpus store."""
