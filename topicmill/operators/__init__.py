"""Operators: parsing, tokens, vocabularies, training, inference and reports."""
