"""Tokenization, compact token storage and training sequence packing."""
