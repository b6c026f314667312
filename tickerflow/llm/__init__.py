"""Operators that prepare text for language-model training: one module per operator.

Each operator takes and returns DataFrames. ``queries`` binds them to the tables of a
data folder with production parameters.
"""
