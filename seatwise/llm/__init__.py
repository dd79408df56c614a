"""Preparing text corpora for language-model training: cleaning, deduplication,
scans, sharding and packing of documents."""
