"""Operators for preparing language-model training data: near duplicates, repeated
passages, secrets, contamination, tokenizing, scoring, search and sharding."""
