"""Operators that prepare training data for language models: cleaning, deduplication, tokens, shards."""
