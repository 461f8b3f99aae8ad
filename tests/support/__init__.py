"""Builders for small synthetic inputs, and pure-Python reference implementations for verifying results."""
