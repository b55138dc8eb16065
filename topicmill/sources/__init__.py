"""Readers for corpus lines, whole files, stop words, vocabularies and saved models."""
