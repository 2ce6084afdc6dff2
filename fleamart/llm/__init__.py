"""Operators that prepare web text for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables
of a data folder and derives the result columns.
"""
