"""Operators for preparing language-model training data: extraction, quality, dedup, mixing, tokens."""
