"""Preparation of text for training language models: filtering, deduplication, tokenizing, formatting."""
