"""Operators for preparing text corpora: language, duplicates, quality, tokens, mixing."""
