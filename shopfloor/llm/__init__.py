"""Operators and jobs that turn raw documents into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables. Nothing else in the library imports this subpackage.
"""
