"""Corpus preparation for language-model training: tokenising, cleaning, deduplication, mixing, search and archives."""
