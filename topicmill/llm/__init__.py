"""Operators that prepare text for language-model training.

Every operator takes and returns DataFrames, reads whole texts and keeps every
row. ``queries`` binds them to the shared tables with production parameters.
"""
