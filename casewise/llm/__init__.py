"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with its own interface over any DataFrame;
``jobs`` applies them to the tables of a folder. Nothing else in the library
imports this package.
"""
