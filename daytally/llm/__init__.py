"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing."""
