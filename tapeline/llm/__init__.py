"""Preparation of text corpora for training language models: filters, deduplication, tokens, archives, shards."""
