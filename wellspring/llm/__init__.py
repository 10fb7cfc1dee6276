"""Corpus preparation for language-model training: deduplication, scoring,
decontamination, tokenising and vector search over document tables."""
