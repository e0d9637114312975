"""Operators that prepare web text for language-model training.

Nothing else in the library imports this package. Each operator is a function of DataFrames in a
module of its own; :mod:`pagecast.llm.queries` applies them to whole tables.
"""
