"""Operators that prepare text for training language models: filters, duplicates, mixing, packing, search."""
