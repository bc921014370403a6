"""Fuzzy matching of texts, lines and projects."""
