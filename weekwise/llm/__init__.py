"""Operators that prepare text for training language models: cleaning,
deduplication, mixing and encoding of a document collection."""
