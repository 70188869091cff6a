"""Preparation of language-model training data: cleaning, deduplication,
decontamination, formatting, packing and sharding of text corpora on Spark."""
