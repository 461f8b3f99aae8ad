"""Spark ML models trained on the corpus."""
