"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. See :mod:`marmita.llm.corpus` for the edge-case
handling shared by all operators.
"""
