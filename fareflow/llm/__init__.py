"""Corpus preparation for language-model training data: deduplication, filtering, extraction, mixing, tokenising."""
