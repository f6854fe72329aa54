"""Preparing text corpora for language-model training: deduplication, extraction, filtering, mixing, encoding."""
