"""Corpus preparation for language-model training: extraction, deduplication, mixing, tokenisation."""
