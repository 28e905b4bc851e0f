"""Preparing text corpora for language-model training: deduplication, filtering, tokens and archives."""
