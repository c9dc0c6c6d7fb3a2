"""Operators that clean, deduplicate, tokenise and place large text corpora."""
