"""Operators that prepare large text collections for training language
models: filtering, deduplication, mixing, packing, archives and token files."""
