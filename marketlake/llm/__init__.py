"""Preparation of text corpora for language-model training: filtering, deduplication, formatting and packing."""
