"""Preparation of text collections for language-model training."""
