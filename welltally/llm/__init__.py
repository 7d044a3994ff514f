"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`jobs` applies
them to whole tables. Nothing else in the library imports this package.
"""
