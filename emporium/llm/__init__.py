"""Preparation of language-model training data: extraction, filtering, de-duplication, tokenising and packing."""
