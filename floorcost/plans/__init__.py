"""Comparison reports and the source-system transformations they are built from."""
