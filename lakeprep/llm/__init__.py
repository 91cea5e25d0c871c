"""Preparation of language-model training data: scoring, deduplication, mixing and search."""
