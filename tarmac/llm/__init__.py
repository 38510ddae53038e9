"""Preparing text corpora for language-model training: filter, deduplicate, mix, score, archive and pack."""
