"""Operators that prepare text collections for language-model training.

Every operator takes and returns DataFrames. Nothing else in the library
imports this subpackage.
"""
